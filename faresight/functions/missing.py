"""Missing values: NaN and the textual missing markers both become SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from faresight.schemas import MISSING_MARKERS


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_number(c: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def below(c: Column, bound: float, inclusive: bool = False) -> Column:
    """``c < bound`` (or ``<=``). NaN sorts above every number in Spark, so it never qualifies,
    and the plain comparison can be pushed down to the Parquet scan."""
    limit = F.lit(float(bound))
    return c <= limit if inclusive else c < limit


def at_least(c: Column, bound: float) -> Column:
    """``c >= bound`` for a number (NULL and NaN never qualify); the comparison is pushable."""
    return (c >= F.lit(float(bound))) & ~F.isnan(c)


def marker_to_null(c: Column, markers: list[str] | None = None) -> Column:
    """Text exactly equal to a missing marker becomes NULL (exact match, case and spaces kept)."""
    return F.when(~c.isin(markers if markers is not None else MISSING_MARKERS), c)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Read every NaN of every floating-point column as NULL.

    A projection, so unused columns are still pruned from the scan.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def markers_as_null(df: DataFrame) -> DataFrame:
    """Turn missing markers in every string column into NULL."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            cols.append(marker_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
