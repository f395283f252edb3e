"""Summaries of one month of green trips: per day, hour, zone, provider, rate code and payment.

All of them are single-pass aggregations that Spark runs as a partial (map-side) aggregate,
one hash exchange of partial results and a final aggregate, so a zone or day holding a large
share of the trips never concentrates raw rows in one task. Window functions only run over
already aggregated rows (at most one per zone and day). Sums of money and distance are exact
decimals, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.missing import at_least, below, is_number, nan_as_null, nan_to_null
from faresight.operators.relational import (
    exact_sum,
    exact_sum_decimal,
    hour_start,
    in_half_open,
    ts_literal,
)
from faresight.schemas import GREEN_AMOUNT_PARTS
from faresight.plans.sqltext import exact_sum as exact_sum_sql
from faresight.plans.sqltext import nan_null
from faresight.sources.tables import read_table

def _pickup():
    return F.col("lpep_pickup_datetime")


def _green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")




# ---------------------------------------------------------------- per day


def daily_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, miles, revenue and tips (NaN as NULL, exact sums)."""
    return (
        nan_as_null(trips)
        .groupBy(F.to_date(_pickup()).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum(F.col("trip_distance")).alias("distance"),
            exact_sum(F.col("total_amount")).alias("revenue"),
            exact_sum(F.col("tip_amount")).alias("tips"),
        )
    )


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, miles, revenue and tips per pickup date."""
    return daily_summary(_green(spark, data_dir))


DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       {exact_sum_sql('trip_distance')} AS distance, {exact_sum_sql('total_amount')} AS revenue,
       {exact_sum_sql('tip_amount')} AS tips
FROM green_trips GROUP BY 1
"""


def surcharge_totals(trips: DataFrame) -> DataFrame:
    """Per pickup date: congestion, central-district and improvement surcharges."""
    return trips.groupBy(F.to_date(_pickup()).alias("pickup_date")).agg(
        exact_sum(F.col("congestion_surcharge")).alias("congestion"),
        exact_sum(F.col("cbd_congestion_fee")).alias("cbd"),
        exact_sum(F.col("improvement_surcharge")).alias("improvement"),
    )


def surcharge_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion, central-district and improvement surcharges per pickup date."""
    return surcharge_totals(_green(spark, data_dir))


SURCHARGE_TOTALS_BY_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       {exact_sum_sql('congestion_surcharge')} AS congestion, {exact_sum_sql('cbd_congestion_fee')} AS cbd,
       {exact_sum_sql('improvement_surcharge')} AS improvement
FROM green_trips GROUP BY 1
"""


def refunds_per_day(trips: DataFrame) -> DataFrame:
    """Trips with a negative amount charged (NULL and NaN are not refunds), per pickup date."""
    return (
        trips.where(below(F.col("total_amount"), 0.0))
        .groupBy(F.to_date(_pickup()).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("refunds"), exact_sum(F.col("total_amount")).alias("refunded"))
    )


def refund_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded trips (negative amount charged) and the money refunded per pickup date."""
    return refunds_per_day(_green(spark, data_dir))


REFUND_TRIPS_BY_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS refunds,
       {exact_sum_sql('total_amount')} AS refunded
FROM green_trips WHERE total_amount < 0 AND {nan_null('total_amount')} IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- per zone and time


def pickups_per_zone_hour(trips: DataFrame) -> DataFrame:
    """Pickups per clock hour and pickup zone."""
    return trips.groupBy(
        hour_start(_pickup()).alias("pickup_hour"), "PULocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))


def hourly_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pickup zone and clock hour (the hour's start)."""
    return pickups_per_zone_hour(_green(spark, data_dir))


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, PULocationID, COUNT(*) AS trips
FROM green_trips GROUP BY 1, 2
"""


def zone_pair_totals(trips: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup ID, drop-off ID) pair."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue")
    )


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue for every (pickup ID, drop-off ID) pair present."""
    return zone_pair_totals(_green(spark, data_dir))


ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT PULocationID, DOLocationID, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM green_trips GROUP BY 1, 2
"""


def duration_per_zone(trips: DataFrame) -> DataFrame:
    """Mean and largest duration in minutes per pickup zone.

    The mean is an exact integer sum of microseconds divided once, so it is deterministic.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    return (
        trips.select("PULocationID", micros.alias("us"))
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.sum("us").cast("double") / F.count("us") / F.lit(60_000_000.0)).alias("avg_minutes"),
            (F.max("us").cast("double") / F.lit(60_000_000.0)).alias("max_minutes"),
        )
    )


def trip_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest trip duration in minutes per pickup zone."""
    return duration_per_zone(_green(spark, data_dir))


TRIP_DURATION_BY_ZONE_SQL = """
SELECT PULocationID, COUNT(*) AS trips,
       AVG(date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime)) / 60000000.0 AS avg_minutes,
       MAX(date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime)) / 60000000.0 AS max_minutes
FROM green_trips GROUP BY 1
"""


def vendor_day_totals(trips: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per provider and pickup date."""
    return trips.groupBy("VendorID", F.to_date(_pickup()).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        exact_sum(F.col("total_amount")).alias("revenue"),
    )


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and revenue per provider and pickup date."""
    return vendor_day_totals(_green(spark, data_dir))


VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT VendorID, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       CAST(SUM(passenger_count) AS BIGINT) AS passengers, {exact_sum_sql('total_amount')} AS revenue
FROM green_trips GROUP BY 1, 2
"""


def longest_per_zone(trips: DataFrame, k: int) -> DataFrame:
    """The ``k`` longest trips of each pickup zone (distance desc, then pickup asc).

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the shuffle, so
    each task ships at most ``k`` rows per zone and a hot zone never lands whole in one task.
    """
    order = Window.partitionBy("PULocationID").orderBy(
        F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last()
    )
    return (
        trips.where(is_number(F.col("trip_distance")))
        .select("PULocationID", "lpep_pickup_datetime", "trip_distance")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("PULocationID", "rank", "lpep_pickup_datetime", "trip_distance")
    )


def longest_trips_per_zone(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` longest green trips of each pickup zone."""
    return longest_per_zone(_green(spark, data_dir), k)


LONGEST_TRIPS_PER_ZONE_SQL = f"""
SELECT PULocationID, CAST(rank AS INTEGER) AS rank, lpep_pickup_datetime, trip_distance FROM (
  SELECT PULocationID, lpep_pickup_datetime, trip_distance,
         row_number() OVER (PARTITION BY PULocationID ORDER BY trip_distance DESC, lpep_pickup_datetime) AS rank
  FROM green_trips WHERE trip_distance IS NOT NULL AND {nan_null('trip_distance')} IS NOT NULL)
WHERE rank <= 3
"""


def zone_share_of_day(trips: DataFrame) -> DataFrame:
    """Each pickup zone's revenue and share of its day's revenue.

    The day total comes from a window over the per-(day, zone) aggregate, not over trips.
    """
    per_zone = trips.groupBy(F.to_date(_pickup()).alias("pickup_date"), "PULocationID").agg(
        exact_sum_decimal(F.col("total_amount")).alias("amount")
    )
    day_total = F.sum("amount").over(Window.partitionBy("pickup_date"))
    return per_zone.select(
        "pickup_date",
        "PULocationID",
        F.col("amount").cast("double").alias("revenue"),
        F.when(day_total != 0, F.col("amount").cast("double") / day_total.cast("double")).alias("share"),
    )


def zone_revenue_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's revenue and share of its day's revenue."""
    return zone_share_of_day(_green(spark, data_dir))


ZONE_REVENUE_SHARE_BY_DAY_SQL = f"""
WITH z AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID,
         SUM(CAST({nan_null('total_amount')} AS DECIMAL(24,6))) AS amount
  FROM green_trips GROUP BY 1, 2)
SELECT pickup_date, PULocationID, CAST(amount AS DOUBLE) AS revenue,
       CASE WHEN SUM(amount) OVER (PARTITION BY pickup_date) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY pickup_date) AS DOUBLE) END AS share
FROM z
"""


def rolling_zone_revenue(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips and revenue of each pickup zone over the ``days`` days ending on each trip day.

    Aggregates to one row per (zone, day) first; the range window then spans day numbers, so
    days without trips still fall inside later windows.
    """
    per_day = trips.groupBy("PULocationID", F.to_date(_pickup()).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum_decimal(F.col("total_amount")).alias("amount")
    )
    window = (
        Window.partitionBy("PULocationID")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return per_day.select(
        "PULocationID",
        "pickup_date",
        F.sum("n").over(window).alias("trips_7d"),
        F.sum("amount").over(window).cast("double").alias("revenue_7d"),
    )


def rolling_7day_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's trips and revenue over the seven days ending on each of its trip days."""
    return rolling_zone_revenue(_green(spark, data_dir), 7)


ROLLING_7DAY_ZONE_REVENUE_SQL = f"""
WITH d AS (
  SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS n,
         SUM(CAST({nan_null('total_amount')} AS DECIMAL(24,6))) AS amount
  FROM green_trips GROUP BY 1, 2)
SELECT a.PULocationID, a.pickup_date, CAST(SUM(b.n) AS BIGINT) AS trips_7d, CAST(SUM(b.amount) AS DOUBLE) AS revenue_7d
FROM d a JOIN d b ON a.PULocationID IS NOT DISTINCT FROM b.PULocationID
  AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2
"""


def busiest_hour(trips: DataFrame) -> DataFrame:
    """The hour of day with most pickups per zone; ties go to the earliest hour."""
    per_hour = trips.groupBy("PULocationID", F.hour(_pickup()).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    best = per_hour.groupBy("PULocationID").agg(F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select("PULocationID", (-F.col("b.neg_hour")).cast("int").alias("hour"), F.col("b.trips").alias("trips"))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with most pickups per zone (ties to the earliest hour)."""
    return busiest_hour(_green(spark, data_dir))


BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (SELECT PULocationID, CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
           FROM green_trips GROUP BY 1, 2)
SELECT PULocationID, hour, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS rn FROM h)
WHERE rn = 1
"""


def fare_per_mile(trips: DataFrame, bound: float = 100.0) -> DataFrame:
    """Fare per mile per pickup zone over trips with ``0 < distance < bound`` and a fare.

    Every zone present gets a row; it is NULL when no trip of the zone qualifies.
    """
    dist = nan_to_null(F.col("trip_distance"))
    fare = nan_to_null(F.col("fare_amount"))
    counted = (dist > 0) & (dist < F.lit(float(bound))) & fare.isNotNull()
    return (
        trips.groupBy("PULocationID")
        .agg(
            F.count(F.when(counted, 1)).alias("trips"),
            exact_sum_decimal(F.when(counted, fare)).alias("fares"),
            exact_sum_decimal(F.when(counted, dist)).alias("miles"),
        )
        .select(
            "PULocationID",
            "trips",
            (F.col("fares").cast("double") / F.col("miles").cast("double")).alias("fare_per_mile"),
        )
    )


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile per pickup zone over trips under the outlier bound."""
    return fare_per_mile(_green(spark, data_dir))


FARE_PER_MILE_BY_ZONE_SQL = f"""
WITH t AS (SELECT PULocationID, {nan_null('trip_distance')} AS d, {nan_null('fare_amount')} AS f
           FROM green_trips),
c AS (SELECT PULocationID, (d > 0 AND d < 100 AND f IS NOT NULL) AS ok, d, f FROM t)
SELECT PULocationID, COUNT(*) FILTER (WHERE ok) AS trips,
       CAST(SUM(CAST(f AS DECIMAL(24,6))) FILTER (WHERE ok) AS DOUBLE)
         / CAST(SUM(CAST(d AS DECIMAL(24,6))) FILTER (WHERE ok) AS DOUBLE) AS fare_per_mile
FROM c GROUP BY 1
"""


# ---------------------------------------------------------------- per code


def payment_tip_share(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, fares, tips and tips as a share of fares."""
    sums = trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("fare_amount")).alias("fares"),
        exact_sum(F.col("tip_amount")).alias("tips"),
    )
    return sums.withColumn("tip_share", F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")))


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, tips and tip share per payment type."""
    return payment_tip_share(_green(spark, data_dir))


TIP_SHARE_BY_PAYMENT_TYPE_SQL = f"""
WITH s AS (SELECT payment_type, COUNT(*) AS trips, {exact_sum_sql('fare_amount')} AS fares, {exact_sum_sql('tip_amount')} AS tips
           FROM green_trips GROUP BY 1)
SELECT payment_type, trips, fares, tips, CASE WHEN fares <> 0 THEN tips / fares END AS tip_share FROM s
"""


def passenger_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share of all trips per passenger count."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("passenger_count", "trips", (F.col("trips") / total).alias("share"))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share of all trips per passenger count (the window runs over the tiny aggregate)."""
    return passenger_distribution(_green(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, COUNT(*) AS trips, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM green_trips GROUP BY 1
"""


def ratecode_totals(trips: DataFrame) -> DataFrame:
    """Per rate code: trips, mean distance and revenue."""
    dist = nan_to_null(F.col("trip_distance"))
    return trips.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        (exact_sum(dist) / F.count(dist)).alias("avg_distance"),
        exact_sum(F.col("total_amount")).alias("revenue"),
    )


def ratecode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and revenue per rate code."""
    return ratecode_totals(_green(spark, data_dir))


RATECODE_SUMMARY_SQL = f"""
SELECT RatecodeID, COUNT(*) AS trips,
       {exact_sum_sql('trip_distance')} / COUNT({nan_null('trip_distance')}) AS avg_distance,
       {exact_sum_sql('total_amount')} AS revenue
FROM green_trips GROUP BY 1
"""


def held_share(trips: DataFrame) -> DataFrame:
    """Per provider: trips, records held before sending (flag ``Y``) and their share."""
    held = F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1))
    return trips.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"), held.alias("held")).withColumn(
        "share", F.col("held") / F.col("trips")
    )


def store_and_forward_share_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records held before sending, and their share, per provider."""
    return held_share(_green(spark, data_dir))


STORE_AND_FORWARD_SHARE_BY_VENDOR_SQL = """
SELECT VendorID, COUNT(*) AS trips, COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') / COUNT(*) AS share
FROM green_trips GROUP BY 1
"""


def reversed_times(trips: DataFrame) -> DataFrame:
    """Per provider: trips and those whose drop-off is before the pickup."""
    reversed_ = F.count(F.when(F.col("lpep_dropoff_datetime") < F.col("lpep_pickup_datetime"), 1))
    return trips.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"), reversed_.alias("reversed"))


def dropoff_before_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: trips, and those whose drop-off is strictly before the pickup."""
    return reversed_times(_green(spark, data_dir))


DROPOFF_BEFORE_PICKUP_SQL = """
SELECT VendorID, COUNT(*) AS trips, COUNT(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS reversed
FROM green_trips GROUP BY 1
"""


def distance_outliers(trips: DataFrame, bound: float) -> DataFrame:
    """Per pickup zone: trips at or above ``bound`` miles and the largest distance."""
    dist = F.col("trip_distance")
    return (
        trips.where(at_least(dist, bound))
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("outliers"), F.max(dist).alias("max_distance"))
    )


def distance_outliers_by_zone(spark: SparkSession, data_dir: str, bound: float = 100.0) -> DataFrame:
    """Trips at or above the outlier distance per pickup zone, with the largest distance."""
    return distance_outliers(_green(spark, data_dir), bound)


DISTANCE_OUTLIERS_BY_ZONE_SQL = f"""
SELECT PULocationID, COUNT(*) AS outliers, MAX(trip_distance) AS max_distance
FROM green_trips WHERE trip_distance >= 100 AND {nan_null('trip_distance')} IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- month and amount checks


def month_position_counts(trips: DataFrame, lo, hi) -> DataFrame:
    """One row: trips picked up before, inside and after ``[lo, hi)``, and with no pickup."""
    p = _pickup()
    return trips.agg(
        F.count(F.when(p < ts_literal(lo), 1)).alias("before"),
        F.count(F.when(in_half_open(p, lo, hi), 1)).alias("inside"),
        F.count(F.when(p >= ts_literal(hi), 1)).alias("after"),
        F.count(F.when(p.isNull(), 1)).alias("missing"),
    )


def green_rows_outside_month(spark: SparkSession, data_dir: str, lo="2025-11-01", hi="2025-12-01") -> DataFrame:
    """Trips picked up before, within and after the month, and with no pickup time."""
    return month_position_counts(_green(spark, data_dir), lo, hi)


GREEN_ROWS_OUTSIDE_MONTH_SQL = """
SELECT COUNT(*) FILTER (WHERE lpep_pickup_datetime < TIMESTAMP '2025-11-01') AS before,
       COUNT(*) FILTER (WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01'
                          AND lpep_pickup_datetime < TIMESTAMP '2025-12-01') AS inside,
       COUNT(*) FILTER (WHERE lpep_pickup_datetime >= TIMESTAMP '2025-12-01') AS after,
       COUNT(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS missing
FROM green_trips
"""


def amount_mismatches(trips: DataFrame, parts: list[str], tolerance: float = 0.005) -> DataFrame:
    """Trips whose amount charged is NULL or differs from the cent-rounded sum of its parts."""
    parts_sum = F.round(sum((F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)) for c in parts), F.lit(0.0)), 2)
    total = F.col("total_amount")
    return (
        trips.select(
            "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount",
            parts_sum.alias("parts_sum"),
        )
        .withColumn("difference", total - F.col("parts_sum"))
        .where(total.isNull() | (F.abs(F.col("difference")) > F.lit(tolerance)))
    )


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose amount charged differs from the sum of its parts by more than half a cent."""
    return amount_mismatches(_green(spark, data_dir), GREEN_AMOUNT_PARTS)


FARE_TOTAL_MISMATCH_SQL = f"""
WITH t AS (
  SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, total_amount,
         round(COALESCE({nan_null('fare_amount')}, 0)
             + COALESCE({nan_null('extra')}, 0)
             + COALESCE({nan_null('mta_tax')}, 0)
             + COALESCE({nan_null('tip_amount')}, 0)
             + COALESCE({nan_null('tolls_amount')}, 0)
             + COALESCE({nan_null('ehail_fee')}, 0)
             + COALESCE({nan_null('improvement_surcharge')}, 0)
             + COALESCE({nan_null('congestion_surcharge')}, 0)
             + COALESCE({nan_null('cbd_congestion_fee')}, 0), 2) AS parts_sum
  FROM green_trips)
SELECT *, total_amount - parts_sum AS difference FROM t
WHERE total_amount IS NULL OR abs(total_amount - parts_sum) > 0.005
"""


# ---------------------------------------------------------------- speed and tip rate


def speed_by_hour(trips: DataFrame, max_distance: float = 100.0, max_minutes: float = 300.0) -> DataFrame:
    """Average speed (miles per hour) per pickup hour of day, a congestion profile.

    Over plausible trips: ``0 < distance < max_distance`` and ``0 < duration <= max_minutes``.
    The speed is total miles over total hours of the hour's trips (exact sums), so long trips
    weigh in proportion to their time.
    """
    dist = F.col("trip_distance")
    micros = F.timestamp_diff("MICROSECOND", F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    plausible = (dist > 0) & below(dist, max_distance) & (micros > 0) & (micros <= F.lit(int(max_minutes * 60_000_000)))
    return (
        trips.where(plausible)
        .groupBy(F.hour(_pickup()).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum_decimal(dist).alias("miles"),
            F.sum(micros).alias("us"),
        )
        .select(
            "hour",
            "trips",
            (F.col("miles").cast("double") / (F.col("us").cast("double") / F.lit(3_600_000_000.0))).alias("avg_mph"),
        )
    )


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per pickup hour of day over plausible trips."""
    return speed_by_hour(_green(spark, data_dir))


TRIP_SPEED_BY_HOUR_SQL = """
WITH t AS (
  SELECT CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour, trip_distance AS d,
         date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) AS us
  FROM green_trips)
SELECT hour, COUNT(*) AS trips,
       CAST(SUM(CAST(d AS DECIMAL(24,6))) AS DOUBLE) / (CAST(SUM(us) AS DOUBLE) / 3600000000.0) AS avg_mph
FROM t WHERE d > 0 AND d < 100 AND us > 0 AND us <= 18000000000 GROUP BY 1
"""


def card_tip_rate(trips: DataFrame) -> DataFrame:
    """Per pickup zone, card-paid trips with a positive fare: tips as a share of fares."""
    fare = F.col("fare_amount")
    card = trips.where((F.col("payment_type") == 1) & (fare > 0) & ~F.isnan(fare))
    sums = card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(fare).alias("fares"),
        exact_sum(F.col("tip_amount")).alias("tips"),
    )
    return sums.select("PULocationID", "trips", "fares", "tips", (F.col("tips") / F.col("fares")).alias("tip_rate"))


def tip_rate_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tips as a share of fares per pickup zone."""
    return card_tip_rate(_green(spark, data_dir))


TIP_RATE_BY_PICKUP_ZONE_SQL = f"""
WITH s AS (
  SELECT PULocationID, COUNT(*) AS trips, {exact_sum_sql('fare_amount')} AS fares, {exact_sum_sql('tip_amount')} AS tips
  FROM green_trips WHERE payment_type = 1 AND fare_amount > 0 AND {nan_null('fare_amount')} IS NOT NULL GROUP BY 1)
SELECT PULocationID, trips, fares, tips, tips / fares AS tip_rate FROM s
"""
