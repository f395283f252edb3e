"""Parquet table scans.

Every query reads its inputs through :func:`read_table`, a plain ``spark.read.parquet`` so that
Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators.relational import materialized_broadcast


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_row_index(spark: SparkSession, path: str, index_column: str = "index") -> DataFrame:
    """Scan a Parquet file and add its rows' 0-based positions in the file as a leading column.

    The position comes from the Parquet reader's ``_metadata.row_index``: exact, computed inside
    each scan task, and independent of how the file is split, so no shuffle or global
    ``row_number`` is needed. Several files are numbered on in the order of their paths, from the
    rows each one holds.
    """
    df = spark.read.parquet(path)
    row = F.col("_metadata.row_index")
    if len(df.inputFiles()) < 2:
        return df.select(row.alias(index_column), *df.columns)
    sizes = df.groupBy(F.col("_metadata.file_path").alias("_path")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    offsets = sizes.select("_path", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    placed = df.select("*", row.alias("_row"), F.col("_metadata.file_path").alias("_path"))
    placed = placed.join(materialized_broadcast(offsets), "_path")
    return placed.select((F.col("_offset") + F.col("_row")).alias(index_column), *df.columns)
