"""Reports that combine green trips with the zone lookup.

The lookup is small and fixed, but it is not clean: an ID can have two rows and two IDs can
share a name. Every report therefore pairs a trip with *every* lookup row of its ID and
groups by names compared exactly. Trips are first reduced to one partial aggregate per zone
ID; only that aggregate meets the (size-checked, broadcast) lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.missing import nan_as_null
from faresight.operators.relational import (
    asc_nulls_last,
    bounded_broadcast,
    desc_nulls_first,
    exact_sum_decimal,
)
from faresight.session import run_database
from faresight.sinks import replace_table
from faresight.plans.sqltext import nan_null
from faresight.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones")



def borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough (pre-aggregated per zone ID)."""
    per_id = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), exact_sum_decimal(F.col("total_amount")).alias("amount")
    )
    lookup = bounded_broadcast(zones.select("LocationID", "Borough"))
    return (
        per_id.join(lookup, per_id["PULocationID"] == lookup["LocationID"], "inner")
        .groupBy("Borough")
        .agg(F.sum("n").alias("trips"), F.sum("amount").cast("double").alias("revenue"))
    )


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough name (exact text, NULL a group)."""
    return borough_totals(*_inputs(spark, data_dir))


REVENUE_BY_BOROUGH_SQL = f"""
SELECT z.Borough, COUNT(*) AS trips,
       CAST(SUM(CAST({nan_null('g.total_amount')} AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
GROUP BY 1
"""


def top_name_pairs(trips: DataFrame, zones: DataFrame, k: int) -> DataFrame:
    """The ``k`` (pickup zone, drop-off zone) name pairs with most revenue, ranked 1..k."""
    per_pair = trips.groupBy("PULocationID", "DOLocationID").agg(
        exact_sum_decimal(F.col("total_amount")).alias("amount")
    )
    pu = bounded_broadcast(zones.select(F.col("LocationID").alias("pu_id"), F.col("Zone").alias("pu_zone")))
    do = bounded_broadcast(zones.select(F.col("LocationID").alias("do_id"), F.col("Zone").alias("do_zone")))
    named = (
        per_pair.join(pu, per_pair["PULocationID"] == pu["pu_id"], "inner")
        .join(do, per_pair["DOLocationID"] == do["do_id"], "inner")
        .groupBy("pu_zone", "do_zone")
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )
    order = [desc_nulls_first("revenue"), asc_nulls_last("pu_zone"), asc_nulls_last("do_zone")]
    top = named.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pu_zone", "do_zone", "revenue"
    )


def top_zone_pairs_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup and drop-off zone name pairs earning most."""
    return top_name_pairs(*_inputs(spark, data_dir), k)


TOP_ZONE_PAIRS_BY_REVENUE_SQL = f"""
WITH p AS (
  SELECT pu.Zone AS pu_zone, dz.Zone AS do_zone,
         CAST(SUM(CAST({nan_null('g.total_amount')} AS DECIMAL(24,6))) AS DOUBLE) AS revenue
  FROM green_trips g JOIN taxi_zones pu ON g.PULocationID = pu.LocationID
  JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, pu_zone ASC NULLS LAST, do_zone ASC NULLS LAST)
            AS INTEGER) AS rank, pu_zone, do_zone, revenue
FROM p
ORDER BY rank
LIMIT 10
"""


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with pickup and drop-off zone names and boroughs (left joins, NaN as NULL)."""
    pu = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pu_zone"), F.col("Borough").alias("pu_borough")
        )
    )
    do = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("_do_id"), F.col("Zone").alias("do_zone"), F.col("Borough").alias("do_borough")
        )
    )
    t = nan_as_null(trips)
    return (
        t.join(pu, t["PULocationID"] == pu["_pu_id"], "left")
        .join(do, t["DOLocationID"] == do["_do_id"], "left")
        .select(*t.columns, "pu_zone", "pu_borough", "do_zone", "do_borough")
    )


def trips_with_zone_names(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write trips with zone names as a table and return the table."""
    target = table or f"{run_database(spark, 'trips_with_zone_names')}.trips_with_zone_names"
    replace_table(with_zone_names(*_inputs(spark, data_dir)), target)
    return spark.table(target)


TRIPS_WITH_ZONE_NAMES_SQL = f"""
SELECT g.VendorID, g.lpep_pickup_datetime, g.lpep_dropoff_datetime, g.store_and_fwd_flag, g.RatecodeID,
       g.PULocationID, g.DOLocationID, g.passenger_count,
       {nan_null('g.trip_distance')} AS trip_distance,
       {nan_null('g.fare_amount')} AS fare_amount,
       {nan_null('g.extra')} AS extra,
       {nan_null('g.mta_tax')} AS mta_tax,
       {nan_null('g.tip_amount')} AS tip_amount,
       {nan_null('g.tolls_amount')} AS tolls_amount,
       {nan_null('g.ehail_fee')} AS ehail_fee,
       {nan_null('g.improvement_surcharge')} AS improvement_surcharge,
       {nan_null('g.total_amount')} AS total_amount,
       g.payment_type, g.trip_type,
       {nan_null('g.congestion_surcharge')} AS congestion_surcharge,
       {nan_null('g.cbd_congestion_fee')} AS cbd_congestion_fee,
       pu.Zone AS pu_zone, pu.Borough AS pu_borough, dz.Zone AS do_zone, dz.Borough AS do_borough
FROM green_trips g LEFT JOIN taxi_zones pu ON g.PULocationID = pu.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
"""


def unmatched_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role, trip counts of zone IDs (NULL included) that have no lookup row."""
    ids = bounded_broadcast(zones.select("LocationID").distinct())
    parts = []
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        counts = trips.groupBy(F.col(column).alias("LocationID")).agg(F.count(F.lit(1)).alias("trips"))
        parts.append(
            counts.join(ids, counts["LocationID"] == ids["LocationID"], "left_anti").select(
                F.lit(role).alias("role"), "LocationID", "trips"
            )
        )
    return parts[0].unionByName(parts[1])


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup or drop-off zone ID that has no lookup row."""
    return unmatched_ids(*_inputs(spark, data_dir))


UNMATCHED_ZONE_TRIPS_SQL = """
SELECT 'pickup' AS role, PULocationID AS LocationID, COUNT(*) AS trips FROM green_trips
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, COUNT(*) FROM green_trips
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
"""


def airfield_totals(trips: DataFrame, zones: DataFrame, service_zone: str = "Airfield") -> DataFrame:
    """Trips and revenue to and from airfield zones, per direction and zone name."""
    airfields = bounded_broadcast(zones.where(F.col("service_zone") == service_zone).select("LocationID", "Zone"))
    parts = []
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        per_id = trips.groupBy(column).agg(
            F.count(F.lit(1)).alias("n"), exact_sum_decimal(F.col("total_amount")).alias("amount")
        )
        parts.append(
            per_id.join(airfields, per_id[column] == airfields["LocationID"], "inner")
            .groupBy("Zone")
            .agg(F.sum("n").alias("trips"), F.sum("amount").cast("double").alias("revenue"))
            .select(F.lit(role).alias("role"), "Zone", "trips", "revenue")
        )
    return parts[0].unionByName(parts[1])


def airfield_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue to and from airfield zones, per direction and zone."""
    return airfield_totals(*_inputs(spark, data_dir))


AIRFIELD_TRIPS_SQL = f"""
SELECT 'pickup' AS role, z.Zone, COUNT(*) AS trips,
       CAST(SUM(CAST({nan_null('g.total_amount')} AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID WHERE z.service_zone = 'Airfield' GROUP BY 2
UNION ALL
SELECT 'dropoff', z.Zone, COUNT(*),
       CAST(SUM(CAST({nan_null('g.total_amount')} AS DECIMAL(24,6))) AS DOUBLE)
FROM green_trips g JOIN taxi_zones z ON g.DOLocationID = z.LocationID WHERE z.service_zone = 'Airfield' GROUP BY 2
"""


def lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Lookup rows whose ID has several rows (kind ``id``) or whose name has several IDs (``name``)."""
    rows = zones.select("LocationID", "Zone")
    repeated_ids = rows.groupBy("LocationID").count().where("count > 1").select("LocationID")
    shared_names = (
        rows.where(F.col("Zone").isNotNull())
        .groupBy("Zone")
        .agg(F.count_distinct("LocationID").alias("ids"))
        .where("ids > 1")
        .select("Zone")
    )
    by_id = rows.join(repeated_ids, "LocationID", "left_semi").select(F.lit("id").alias("kind"), "LocationID", "Zone")
    by_name = rows.join(shared_names, "Zone", "left_semi").select(F.lit("name").alias("kind"), "LocationID", "Zone")
    return by_id.unionByName(by_name)


def zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows whose ID repeats or whose name is shared by several IDs."""
    return lookup_conflicts(read_table(spark, data_dir, "taxi_zones"))


ZONE_LOOKUP_CONFLICTS_SQL = """
SELECT 'id' AS kind, LocationID, Zone FROM taxi_zones
WHERE LocationID IN (SELECT LocationID FROM taxi_zones GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'name', LocationID, Zone FROM taxi_zones
WHERE Zone IN (SELECT Zone FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT LocationID) > 1)
"""
