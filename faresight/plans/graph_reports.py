"""Zone-to-zone trip flows as a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.graph import pagerank
from faresight.sources.tables import read_table


def zone_flow_edges(trips: DataFrame) -> DataFrame:
    """``src, dst, weight``: trips from pickup to drop-off zone, rows with a NULL ID skipped."""
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def zone_flow_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every zone ID appearing in a trip, over trips weighted by count."""
    ranks = pagerank(zone_flow_edges(read_table(spark, data_dir, "green_trips")), damping=damping)
    return ranks.select(F.col("node").alias("LocationID"), "rank")
