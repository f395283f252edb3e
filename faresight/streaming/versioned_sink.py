"""An exactly-once sink for streaming aggregates in update mode.

Each micro-batch writes the rows it changed into its own folder ``batch_id=<n>`` with
``overwrite``: a replayed batch (after a failure or restart) rewrites the same folder with the
same rows, so nothing is counted twice. The current result is, per key, the row of the latest
batch that wrote it; reading it is one aggregate over the (small) aggregate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's rows to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    versions = spark.read.parquet(path)
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
