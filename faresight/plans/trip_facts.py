"""One table of all trips, yellow and green, each distinct trip once and under a lasting id.

The id is a digest of the trip's own values. It does not depend on other rows, on the order of loading or
on how a missing value or a zero was spelled, so reloading any part of the data gives the same ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faresight.functions.missing import nan_to_null
from faresight.operators.csv_typing import bind_declared, rows_to_keep
from faresight.operators.relational import month_text
from faresight.plans.yellow_loads import DECLARED, clean_trips
from faresight.session import run_dir
from faresight.sinks import overwrite_partitions, read_partitioned
from faresight.sources.tables import read_table

#: Columns that both colours share, with their types; yellow trips lack the last three.
TRIP_COLUMNS = {
    "VendorID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "ehail_fee": "double",
    "trip_type": "bigint",
    "cbd_congestion_fee": "double",
}


def common_trips(trips: DataFrame, color: str, prefix: str) -> DataFrame:
    """``trips`` in the common columns; NaN reads as NULL and -0.0 as 0.0."""
    known = set(trips.columns)

    def value(name: str, kind: str) -> Column:
        if name not in known:
            return F.lit(None).cast(kind)
        return nan_to_null(F.col(name)) + F.lit(0.0) if kind == "double" else F.col(name).cast(kind)

    pickup = F.col(f"{prefix}_pickup_datetime")
    return trips.select(
        F.lit(color).alias("color"),
        month_text(pickup).alias("pickup_month"),
        pickup.alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        *[value(c, t).alias(c) for c, t in TRIP_COLUMNS.items()],
    )


def trip_id(trips: DataFrame) -> Column:
    """SHA-256 over all columns of a row of :func:`common_trips`.

    Numbers and times enter by the 64-bit xxHash of their bits, which differs for different values and
    avoids their text form, which can change between Java releases. NULL is empty, and text comes last.
    """
    texts = [f.name for f in trips.schema.fields if isinstance(f.dataType, StringType)]
    parts = [F.when(F.col(c).isNotNull(), F.xxhash64(c).cast("string")) for c in trips.columns if c not in texts]
    parts += [F.when(F.col(c).isNotNull(), F.concat(F.length(c), F.lit(":"), c)) for c in texts]
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def distinct_trips(*tables: DataFrame) -> DataFrame:
    """``trip_id``, the common columns and ``copies``, for every distinct trip of the tables.

    Trips are dealt out by ranges of month, times and zones. Equal trips meet in one of these, so that
    counting copies needs no other shuffle, and the months lie together as :func:`write_trip_facts` wants them.
    """
    trips = tables[0]
    for more in tables[1:]:
        trips = trips.unionByName(more)
    trips = trips.repartitionByRange("pickup_month", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
    counted = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(trip_id(trips).alias("trip_id"), *trips.columns, "copies")


def write_trip_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write trips with one partition per pickup month and read them back in their own columns.

    Trips as :func:`distinct_trips` returns them lie in ranges of months, so that a task writes few files and
    a month with most of the trips is spread over several tasks.
    """
    overwrite_partitions(facts, path, "pickup_month")
    stored = [f for f in facts.schema.fields if f.name != "pickup_month"]
    schema = StructType([*stored, StructField("pickup_month", StringType())])
    return read_partitioned(facts.sparkSession, path, schema).select(facts.columns)


def build_trip_fact_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all green trips and all well-formed yellow ones as one table and return it.

    Typing the yellow lines costs the most, and their rows are needed more than once: to leave out the bad
    ones, to find the ranges of :func:`distinct_trips` and to write. So they are typed once and kept on disk.
    """
    lines = read_table(spark, data_dir, "yellow_csv_lines")
    typed = rows_to_keep(bind_declared(lines, DECLARED)).persist(StorageLevel.DISK_ONLY)
    try:
        yellow = common_trips(clean_trips(lines, bound=typed), "yellow", "tpep")
        green = common_trips(read_table(spark, data_dir, "green_trips"), "green", "lpep")
        return write_trip_facts(distinct_trips(yellow, green), path or f"{run_dir(spark, 'trip_facts')}/trips")
    finally:
        typed.unpersist()
