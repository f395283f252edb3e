"""Approximate answers with stated error bounds, and uniform sampling.

* quantiles: ``percentile_approx`` keeps a bounded quantile summary per group and merges
  summaries map-side, so a zone with a third of all trips costs one summary per task;
* distinct pairs: HyperLogLog++ (``approx_count_distinct``) per day with 1% relative standard
  deviation, against a 5% bound;
* heavy pickup zones: zone IDs are few, so the per-zone counts are exact (partial aggregation
  makes this as cheap as a sketch); the threshold uses the total from the same aggregate;
* sampling: Bernoulli selection of each row with probability ``fraction``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.missing import nan_to_null
from faresight.sources.tables import read_table

QUANTILE_ACCURACY = 1_000  # rank error about n / accuracy, well inside the 1% bound


def distance_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup zone: distance count and approximate median and 90th percentile."""
    dist = nan_to_null(F.col("trip_distance"))
    return (
        trips.select("PULocationID", dist.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("PULocationID", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distance_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile trip distance per pickup zone, within 1% rank error."""
    return distance_quantiles(read_table(spark, data_dir, "green_trips"))


def distinct_pairs_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trips and HyperLogLog estimate of distinct zone pairs."""
    both = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    pair = F.when(both, F.struct("PULocationID", "DOLocationID"))
    return trips.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("pairs")
    ).select("pickup_date", "trips", "pairs")


def approx_distinct_zone_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pickup, drop-off) zone pairs per day, within 5%."""
    return distinct_pairs_per_day(read_table(spark, data_dir, "green_trips"))


def heavy_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones (NULL a zone) with at least ``share`` of all trips, and their trip counts."""
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_trips") >= F.lit(share) * F.col("_total"))
        .select("PULocationID", "est_trips")
    )


def approx_heavy_pickup_zones(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips, with their trip counts."""
    return heavy_zones(read_table(spark, data_dir, "green_trips"), share)


HEAVY_PICKUP_ZONES_SQL = """
SELECT PULocationID, COUNT(*) AS est_trips FROM green_trips GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM green_trips)
"""


def uniform_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row (each copy of a repeat separately) kept independently with probability ``fraction``."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_green_trips(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of green trips (each row kept with probability ``fraction``)."""
    return uniform_sample(read_table(spark, data_dir, "green_trips"), fraction, seed)
