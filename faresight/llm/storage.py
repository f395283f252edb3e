"""Intermediate tables on shared storage, and the queries' access to the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.session import run_dir
from faresight.sources.tables import read_table


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return the stored table.

    Later steps read the files instead of recomputing their inputs, so a lost executor costs only
    its running tasks.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")  # a quarter smaller than the default for text, at the same speed
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, data_dir, "documents")
