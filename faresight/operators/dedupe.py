"""Exact repeated-row detection that shuffles little when repeats are rare.

Grouping by every column shuffles every full row. Instead, each row gets a 64-bit hash of its
values (NaN made canonical and -0.0 read as 0.0, matching Spark's grouping); one aggregate
finds the hashes seen more than once, shuffling only (hash, count) pairs. Only rows with a
repeated hash (true repeats and rare collisions) are grouped exactly. The set of repeated hashes
is stored once and broadcast after a size check, with a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from faresight.operators.relational import materialized_broadcast

_HASH = "_row_hash"


def _ref(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of all columns; equal rows (NULL = NULL, NaN = NaN) hash alike."""
    parts = []
    for field in df.schema.fields:
        c = _ref(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        parts.append(c)
    return F.xxhash64(*parts)


def repeated_hashes(df: DataFrame) -> DataFrame:
    """Hashes carried by more than one row."""
    return df.select(row_hash(df).alias(_HASH)).groupBy(_HASH).count().where("count > 1").select(_HASH)


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Every group of identical rows with at least two copies, with ``copies``."""
    columns = df.columns
    candidates = df.withColumn(_HASH, row_hash(df)).join(materialized_broadcast(repeated_hashes(df)), _HASH, "left_semi")
    return (
        candidates.groupBy(*[_ref(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
