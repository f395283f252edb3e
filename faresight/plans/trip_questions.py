"""The four trip questions over one month of green trips and the zone lookup.

1. How many trips in a period were short (distance at most a bound)?
2. Which trips under an outlier bound were longest, and on which day was the longest?
3. Which pickup zones earned most on one day?
4. From one named pickup zone, which drop-off zones received the largest single tip?

Zone questions aggregate per zone ID first and only then join the (small, size-checked,
broadcast) lookup, so trip rows are never shuffled and never pass a join: only one partial
aggregate per zone ID crosses the network. Money sums are exact decimals, so IDs that share a
name merge into the same total whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.missing import below, nan_to_null
from faresight.operators.relational import (
    asc_nulls_last,
    bounded_broadcast,
    desc_nulls_first,
    exact_sum_decimal,
    in_half_open,
)
from faresight.plans.sqltext import nan_null
from faresight.sources.tables import read_table

SHORT_TRIP_PERIOD = ("2025-11-01", "2025-12-01")
SHORT_TRIP_MAX_DISTANCE = 1.0
OUTLIER_DISTANCE = 100.0
REVENUE_DAY = "2025-11-18"
TIP_PICKUP_ZONE = "Harlow Creek North"


# ---------------------------------------------------------------- short trips


def count_short_trips(trips: DataFrame, lo, hi, max_distance: float) -> DataFrame:
    """One row ``count``: trips with ``lo <= pickup < hi`` and ``trip_distance <= max_distance``."""
    return trips.where(
        in_half_open(F.col("lpep_pickup_datetime"), lo, hi)
        & below(F.col("trip_distance"), max_distance, inclusive=True)
    ).agg(F.count(F.lit(1)).alias("count"))


def short_trip_count(
    spark: SparkSession,
    data_dir: str,
    lo=SHORT_TRIP_PERIOD[0],
    hi=SHORT_TRIP_PERIOD[1],
    max_distance: float = SHORT_TRIP_MAX_DISTANCE,
) -> DataFrame:
    """Trips picked up in ``[lo, hi)`` with distance at most ``max_distance``."""
    return count_short_trips(read_table(spark, data_dir, "green_trips"), lo, hi, max_distance)


SHORT_TRIP_COUNT_SQL = f"""
SELECT COUNT(*) AS count
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01' AND lpep_pickup_datetime < TIMESTAMP '2025-12-01'
  AND trip_distance <= 1.0 AND {nan_null('trip_distance')} IS NOT NULL
"""


# ---------------------------------------------------------------- longest trips


def trips_under_bound(trips: DataFrame, bound: float) -> DataFrame:
    """Pickup time and distance of trips with ``trip_distance < bound``, longest first.

    NULL and NaN distances never qualify; ties on distance go to the earlier pickup.
    """
    return (
        trips.where(below(F.col("trip_distance"), bound))
        .select("lpep_pickup_datetime", "trip_distance")
        .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last())
    )


def longest_trips(spark: SparkSession, data_dir: str, bound: float = OUTLIER_DISTANCE) -> DataFrame:
    """Trips under the outlier bound with pickup time and distance, longest first."""
    return trips_under_bound(read_table(spark, data_dir, "green_trips"), bound)


LONGEST_TRIPS_SQL = f"""
SELECT lpep_pickup_datetime, trip_distance
FROM green_trips
WHERE trip_distance < 100 AND {nan_null('trip_distance')} IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC NULLS LAST
"""


def longest_trip_day_of(trips: DataFrame, bound: float) -> DataFrame:
    """Calendar day and distance of the first trip of :func:`trips_under_bound` (a top-1)."""
    return (
        trips_under_bound(trips, bound)
        .limit(1)
        .select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance")
    )


def longest_trip_day(spark: SparkSession, data_dir: str, bound: float = OUTLIER_DISTANCE) -> DataFrame:
    """Pickup day and distance of the longest trip under the outlier bound."""
    return longest_trip_day_of(read_table(spark, data_dir, "green_trips"), bound)


LONGEST_TRIP_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance
FROM green_trips
WHERE trip_distance < 100 AND {nan_null('trip_distance')} IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC NULLS LAST
LIMIT 1
"""


# ---------------------------------------------------------------- revenue by pickup zone


def _next_day(day) -> dt.date:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d + dt.timedelta(days=1)


def zone_revenue_on_day(trips: DataFrame, zones: DataFrame, day) -> DataFrame:
    """``Zone, total_amounts`` for trips picked up on ``day``, largest first (NULL first).

    Each trip counts once per lookup row of its pickup ID; IDs sharing a name merge.
    """
    per_id = (
        trips.where(in_half_open(F.col("lpep_pickup_datetime"), day, _next_day(day)))
        .groupBy("PULocationID")
        .agg(exact_sum_decimal(F.col("total_amount")).alias("amount"))
    )
    lookup = bounded_broadcast(zones.select("LocationID", "Zone"))
    return (
        per_id.join(lookup, per_id["PULocationID"] == lookup["LocationID"], "inner")
        .groupBy("Zone")
        .agg(F.sum("amount").cast("double").alias("total_amounts"))
        .orderBy(desc_nulls_first("total_amounts"), asc_nulls_last("Zone"))
    )


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str, day=REVENUE_DAY) -> DataFrame:
    """Amount charged per pickup zone name on ``day``, largest first."""
    return zone_revenue_on_day(
        read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"), day
    )


def top_revenue_pickup_zone(spark: SparkSession, data_dir: str, day=REVENUE_DAY) -> DataFrame:
    """The first row of :func:`revenue_by_pickup_zone`; no row when no trip joins."""
    return revenue_by_pickup_zone(spark, data_dir, day).limit(1)


REVENUE_BY_PICKUP_ZONE_SQL = f"""
SELECT z.Zone,
       CAST(SUM(CAST({nan_null('g.total_amount')} AS DECIMAL(24,6))) AS DOUBLE)
         AS total_amounts
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2025-11-18' AND g.lpep_pickup_datetime < TIMESTAMP '2025-11-19'
GROUP BY z.Zone
ORDER BY total_amounts DESC NULLS FIRST, z.Zone ASC NULLS LAST
"""

TOP_REVENUE_PICKUP_ZONE_SQL = REVENUE_BY_PICKUP_ZONE_SQL.rstrip() + "\nLIMIT 1\n"


# ---------------------------------------------------------------- largest tip by drop-off zone


def largest_tips_from_zone(trips: DataFrame, zones: DataFrame, pickup_zone: str) -> DataFrame:
    """``Zone, largest_tip`` per drop-off zone name for trips from ``pickup_zone``.

    The pickup zone is matched exactly. MAX does not change when a trip is repeated once per
    matching lookup row, so the pickup side is a semi join against the (broadcast) set of
    matching IDs; the drop-off side then pairs per ID maximum with every lookup row.
    """
    pickup_ids = bounded_broadcast(
        zones.where(F.col("Zone") == F.lit(pickup_zone)).select("LocationID").distinct()
    )
    per_id = (
        trips.join(pickup_ids, trips["PULocationID"] == pickup_ids["LocationID"], "left_semi")
        .groupBy("DOLocationID")
        .agg(F.max(nan_to_null(F.col("tip_amount"))).alias("tip"))
    )
    lookup = bounded_broadcast(zones.select("LocationID", "Zone"))
    return (
        per_id.join(lookup, per_id["DOLocationID"] == lookup["LocationID"], "inner")
        .groupBy("Zone")
        .agg(F.max("tip").alias("largest_tip"))
        .orderBy(desc_nulls_first("largest_tip"), asc_nulls_last("Zone"))
    )


def largest_tip_by_dropoff_zone(spark: SparkSession, data_dir: str, zone: str = TIP_PICKUP_ZONE) -> DataFrame:
    """Largest single tip per drop-off zone name for trips from ``zone``, largest first."""
    return largest_tips_from_zone(
        read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"), zone
    )


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str, zone: str = TIP_PICKUP_ZONE) -> DataFrame:
    """The first row of :func:`largest_tip_by_dropoff_zone`; no row when no trip qualifies."""
    return largest_tip_by_dropoff_zone(spark, data_dir, zone).limit(1)


# ---------------------------------------------------------------- all four answers


def answer_row(
    trips: DataFrame,
    zones: DataFrame,
    period=SHORT_TRIP_PERIOD,
    max_distance: float = SHORT_TRIP_MAX_DISTANCE,
    bound: float = OUTLIER_DISTANCE,
    day=REVENUE_DAY,
    zone: str = TIP_PICKUP_ZONE,
) -> DataFrame:
    """The four answers side by side in one row (defaults: the month of November 2025).

    Each answer is a zero- or one-row DataFrame; they are attached to a single seed row by
    left joins on a constant key, so a question without an answer leaves its column NULL.
    """
    spark = trips.sparkSession
    answers = [
        count_short_trips(trips, *period, max_distance).select(F.col("count").alias("short_trips")),
        longest_trip_day_of(trips, bound).select(F.col("pickup_day").alias("longest_trip_day")),
        zone_revenue_on_day(trips, zones, day).limit(1).select(F.col("Zone").alias("top_revenue_zone")),
        largest_tips_from_zone(trips, zones, zone).limit(1).select(F.col("Zone").alias("top_tip_zone")),
    ]
    row = spark.range(1).select(F.lit(1).alias("_k"))
    for answer in answers:
        row = row.join(F.broadcast(answer.withColumn("_k", F.lit(1))), "_k", "left")
    return row.select("short_trips", "longest_trip_day", "top_revenue_zone", "top_tip_zone")


def trip_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four trip questions answered together in one row."""
    return answer_row(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"))
