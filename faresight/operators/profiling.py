"""Table profiles: shape, per-column non-null counts and types, and an ordered preview.

A column profile is one aggregate over the table (``count(c)`` for every column, NaN read as
NULL), unpivoted on the single result row; the table is scanned once whatever its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from faresight.functions.missing import nan_to_null


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: ``rows`` (repeats counted) and ``columns`` of ``df``, with ``table_name``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).cast("string").alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def profile_with_rows(df: DataFrame) -> tuple[int, list[tuple]]:
    """Row count and column profile rows of ``df`` from a single aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(f)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)],
    ).first()
    profile = [
        (i, f.name, row[f"c{i}"], f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)
    ]
    return row["_rows"], profile


def _present(field):
    c = F.col(f"`{field.name}`")
    return nan_to_null(c) if isinstance(field.dataType, (DoubleType, FloatType)) else c


def _counts(df: DataFrame) -> DataFrame:
    return df.agg(*[F.count(_present(f)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])


def column_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, non_null, data_type`` for every column, in one pass.

    NaN counts as NULL; ``data_type`` is Spark's SQL type name (bigint, double, ...).
    """
    fields = df.schema.fields
    counts = _counts(df)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"c{i}").alias("non_null"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def preview(df_with_index: DataFrame, n: int, index_column: str = "index") -> DataFrame:
    """Rows at 0-based positions ``0 .. n-1`` in position order; ``n = 0`` keeps only the schema."""
    if n <= 0:
        return df_with_index.limit(0)
    return df_with_index.where(F.col(index_column) < n).orderBy(index_column)
