"""Running aggregates and de-duplication over a stream of green trips.

The trips stream is a file source over Parquet files (new files are picked up as they land, up to
``maxBytesPerTrigger`` at a time); every job keeps a checkpoint, so a restart resumes from the
last committed batch. Hourly windows run in append mode behind a watermark; running totals
without a lateness bound run in update mode into a batch-versioned sink
(:mod:`faresight.streaming.versioned_sink`). ``trigger(availableNow=True)`` drains what has
landed and stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from faresight.functions.missing import nan_as_null
from faresight.operators.relational import (
    bounded_broadcast,
    exact_sum_decimal,
    hour_start,
    instant_to_ntz,
    ntz_to_instant,
)
from faresight.plans.sqltext import exact_sum as exact_sum_sql
from faresight.session import run_dir
from faresight.sources.tables import table_path
from faresight.sources.text_lines import single_file_glob
from faresight.streaming.file_source import BATCH_BYTES, NO_AGE_LIMIT
from faresight.streaming.versioned_sink import batch_writer, read_latest


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @staticmethod
    def under(folder: str) -> "StreamPaths":
        return StreamPaths(output=f"{folder}/output", checkpoint=f"{folder}/checkpoint")


def trip_stream(spark: SparkSession, source: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Green trips as a stream from the Parquet files at ``source`` (a folder or glob)."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", NO_AGE_LIMIT)
        .parquet(source)
    )


@contextmanager
def state_per_slot(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in one partition per task slot at most.

    Totals per date, zone or hour are few however many trips there are, while each state partition
    costs a task and a commit in every micro-batch. A restarted stream keeps its first number.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_until_drained(query) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_update(aggregate: DataFrame, paths: StreamPaths, name: str) -> None:
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(batch_writer(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
    )
    with state_per_slot(aggregate.sparkSession):
        query = writer.start()
    run_until_drained(query)


# ---------------------------------------------------------------- hourly revenue per zone


def hourly_zone_revenue(trips: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Trips and revenue per clock hour and pickup zone, with a watermark of ``lateness``.

    In append mode a window is emitted once, when the watermark passes its end. Rows further
    than ``lateness`` behind the latest pickup seen in earlier batches may be dropped; every
    other window is exact.
    """
    return (
        trips.withColumn("event_time", ntz_to_instant(F.col("lpep_pickup_datetime")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum_decimal(F.col("total_amount")).alias("amount"))
        .select(
            instant_to_ntz(F.col("w.start")).alias("window_start"),
            "PULocationID",
            "trips",
            F.col("amount").cast("double").alias("revenue"),
        )
    )


def hourly_totals(trips: DataFrame) -> DataFrame:
    """The same hourly totals computed in batch."""
    return trips.groupBy(hour_start(F.col("lpep_pickup_datetime")).alias("window_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum_decimal(F.col("total_amount")).cast("double").alias("revenue")
    )


def run_hourly_zone_revenue(
    spark: SparkSession, source: str, schema, paths: StreamPaths, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream hourly windows until drained; return closed windows plus the still-open tail.

    Closed windows are appended once each to a Parquet file sink (exactly once through its
    commit log). When the stream has drained, the windows still open all start after the
    latest closed window; they are computed in batch from the landed files, reading only rows
    picked up from that hour on (pushed down to the scan), so every window appears once.
    """
    writer = (
        hourly_zone_revenue(trip_stream(spark, source, schema, batch_bytes))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .queryName("hourly_zone_revenue")
        .trigger(availableNow=True)
    )
    with state_per_slot(spark):
        query = writer.start()
    run_until_drained(query)
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(paths.output)
    last_closed = closed.agg(F.max("window_start")).first()[0]
    landed = spark.read.schema(schema).parquet(source)
    if last_closed is not None:
        landed = landed.where(F.col("lpep_pickup_datetime") >= F.lit(last_closed) + F.expr("INTERVAL 1 HOUR"))
    open_tail = hourly_totals(landed).join(closed, ["window_start", "PULocationID"], "left_anti")
    return closed.unionByName(open_tail)


HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("PULocationID", LongType()),
        StructField("trips", LongType()),
        StructField("revenue", DoubleType()),
    ]
)


def _green_source(spark: SparkSession, data_dir: str):
    path = table_path(data_dir, "green_trips")
    return single_file_glob(path), spark.read.parquet(path).schema


def streaming_hourly_zone_revenue(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Hourly trips and revenue per pickup zone over a stream of green trips."""
    source, schema = _green_source(spark, data_dir)
    paths = paths or StreamPaths.under(run_dir(spark, "streaming_hourly_zone_revenue"))
    return run_hourly_zone_revenue(spark, source, schema, paths)


# Exact results of the drained streams, for checking (no row of a drained one-file stream is late).
STREAMING_HOURLY_ZONE_REVENUE_SQL = f"""
SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, PULocationID, COUNT(*) AS trips,
       {exact_sum_sql('total_amount')} AS revenue
FROM green_trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------- daily counts


def daily_counts(trips: DataFrame) -> DataFrame:
    """Running trips and revenue per pickup date (no lateness bound: nothing is dropped)."""
    return trips.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum_decimal(F.col("total_amount")).cast("double").alias("revenue")
    )


def run_daily_counts(
    spark: SparkSession, source: str, schema, paths: StreamPaths, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run the daily count stream until drained; return the latest values."""
    _run_update(daily_counts(trip_stream(spark, source, schema, batch_bytes)), paths, "daily_trip_counts")
    return read_latest(spark, paths.output, ["pickup_date"], ["trips", "revenue"])


def streaming_daily_trip_counts(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running trips and revenue per pickup date over a stream of green trips."""
    source, schema = _green_source(spark, data_dir)
    paths = paths or StreamPaths.under(run_dir(spark, "streaming_daily_trip_counts"))
    return run_daily_counts(spark, source, schema, paths)


STREAMING_DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM green_trips GROUP BY 1
"""


# ---------------------------------------------------------------- revenue per zone name


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running trips and revenue per pickup zone name (stream joined to the fixed lookup)."""
    lookup = bounded_broadcast(zones.select("LocationID", "Zone"))
    return (
        trips.join(lookup, trips["PULocationID"] == lookup["LocationID"], "inner")
        .groupBy("Zone")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum_decimal(F.col("total_amount")).cast("double").alias("revenue"))
    )


def run_zone_revenue(spark: SparkSession, source: str, schema, zones: DataFrame, paths: StreamPaths) -> DataFrame:
    """Run the zone revenue stream until drained; return the latest values."""
    _run_update(zone_revenue(trip_stream(spark, source, schema), zones), paths, "zone_revenue")
    return read_latest(spark, paths.output, ["Zone"], ["trips", "revenue"])


def streaming_zone_revenue(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running trips and revenue per pickup zone name over a stream of green trips."""
    source, schema = _green_source(spark, data_dir)
    zones = spark.read.parquet(table_path(data_dir, "taxi_zones"))
    paths = paths or StreamPaths.under(run_dir(spark, "streaming_zone_revenue"))
    return run_zone_revenue(spark, source, schema, zones, paths)


STREAMING_ZONE_REVENUE_SQL = f"""
SELECT z.Zone, COUNT(*) AS trips, {exact_sum_sql('g.total_amount')} AS revenue
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID GROUP BY 1
"""


# ---------------------------------------------------------------- de-duplication


def _keep_new_rows(output: str, hours: int):
    """Write a micro-batch's distinct rows but for those kept before, within the latest hours."""
    latest = {}  # the latest pickup kept by each micro-batch; read from the output after a restart

    def folder(batch_id: int) -> str:
        return f"{output}/batch_id={batch_id}"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pickup = F.max("lpep_pickup_datetime")
        rows = nan_as_null(batch).distinct()
        if batch_id and batch_id - 1 not in latest:
            kept = spark.read.parquet(output).where(F.col("batch_id") < batch_id)
            latest.update(kept.groupBy("batch_id").agg(pickup).collect())
        earlier = {k: t for k, t in latest.items() if k < batch_id and t is not None}
        if earlier:
            since = max(earlier.values()) - timedelta(hours=hours)
            recent = spark.read.parquet(*[folder(k) for k, t in earlier.items() if t >= since])
            recent = recent.where(F.col("lpep_pickup_datetime") >= F.lit(since))
            recent = recent.select([F.col(c).alias(f"kept_{c}") for c in rows.columns])
            same = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in rows.columns]
            rows = rows.join(recent, reduce(and_, same), "left_anti")
        rows.write.mode("overwrite").parquet(folder(batch_id))
        latest[batch_id] = spark.read.parquet(folder(batch_id)).agg(pickup).first()[0]

    return process


def run_dedupe(
    spark: SparkSession, source: str, schema, paths: StreamPaths, hours: int = 1, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Keep each distinct trip of the stream (NaN read as NULL), however late it lands.

    A row is dropped if its micro-batch holds it already, or if it was kept before and was picked
    up no more than ``hours`` before the latest pickup kept. Older repeats may stay. A replayed
    micro-batch replaces its own folder.
    """
    query = (
        trip_stream(spark, source, schema, batch_bytes)
        .writeStream.foreachBatch(_keep_new_rows(paths.output, hours))
        .option("checkpointLocation", paths.checkpoint)
        .queryName("trip_dedupe")
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return spark.read.parquet(paths.output).select([f.name for f in schema.fields])


def streaming_trip_dedupe(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Green trips streamed into a sink without repeats seen within one hour."""
    source, schema = _green_source(spark, data_dir)
    paths = paths or StreamPaths.under(run_dir(spark, "streaming_trip_dedupe"))
    return run_dedupe(spark, source, schema, paths)
