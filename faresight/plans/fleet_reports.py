"""How many cabs the green trips needed: trips under way at once, and pickups without a free cab nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators.relational import ntz_to_instant
from faresight.operators.sweeps import running_total
from faresight.sources.tables import read_table


def _timed(trips: DataFrame) -> DataFrame:
    return trips.where("lpep_dropoff_datetime > lpep_pickup_datetime")


def peak_under_way(trips: DataFrame) -> DataFrame:
    """``day, peak, peak_at``: the most trips under way at one moment of each day, and when first.

    A trip is under way from its pickup until just before its drop-off; one that does not end after it
    began never is. Repeated rows count each time. Days without a trip under way are left out.
    """
    trips = _timed(trips)
    ends = trips.select(F.col("lpep_pickup_datetime").alias("at"), F.lit(1).alias("change")).unionAll(
        trips.select("lpep_dropoff_datetime", F.lit(-1))
    )
    # Every day also has its midnight, when trips of the day before may still be under way.
    midnights = ends.select(F.to_date("at").cast("timestamp_ntz").alias("at")).distinct().withColumn("change", F.lit(0))
    totals = running_total(ends.unionAll(midnights)).withColumn("day", F.to_date("at"))
    first = F.struct("total", (-F.unix_micros(ntz_to_instant(F.col("at")))).alias("soonest"), "at")
    days = totals.groupBy("day").agg(F.max(first).alias("top"), F.max_by("total", "at").alias("left"))
    days = days.select("day", F.col("top.total").alias("peak"), F.col("top.at").alias("peak_at"), "left")
    # Days on which nothing begins or ends, while trips go on.
    after = days.withColumn("next", F.lead("day").over(Window.orderBy("day"))).where("left > 0 AND next > day + 1")  # one row a day
    quiet = after.select(F.explode(F.expr("sequence(day + 1, next - 1)")).alias("day"), F.col("left").alias("peak"))
    quiet = quiet.select("day", "peak", F.col("day").cast("timestamp_ntz").alias("peak_at"))
    return days.where("peak > 0").select("day", "peak", "peak_at").unionAll(quiet)


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of green trips under way at one moment of each day."""
    return peak_under_way(read_table(spark, data_dir, "green_trips"))


def cab_shortage(trips: DataFrame) -> DataFrame:
    """``LocationID, day, pickups, dropoffs, brought_in, free_cabs`` per zone and day with a start or end.

    A cab is free in a zone from the end of a trip there until a pickup takes it; a pickup that finds none
    brings one in. At equal times, ends come first. With ``x`` the ends minus the starts so far, the cabs
    brought in so far are as many as ``x`` ever fell below zero, which needs no walk from trip to trip.
    """
    trips = _timed(trips)
    starts = trips.select(F.col("PULocationID").alias("LocationID"), F.col("lpep_pickup_datetime").alias("at"), F.lit(-1).alias("change"))
    ends = trips.select("DOLocationID", "lpep_dropoff_datetime", F.lit(1))
    changes = starts.unionAll(ends)
    day = F.to_date("at").alias("day")
    counts = changes.groupBy("LocationID", day).agg(
        F.count(F.when(F.col("change") < 0, 1)).alias("pickups"), F.count(F.when(F.col("change") > 0, 1)).alias("dropoffs")
    )
    lows = running_total(changes, "LocationID").groupBy("LocationID", day).agg(
        F.min("total").alias("low"), F.max_by("total", "at").alias("last")
    )
    days = Window.partitionBy("LocationID").orderBy("day")  # one row a zone and day
    so_far = F.greatest(F.lit(0), -F.min("low").over(days))
    found = counts.join(lows, ["LocationID", "day"]).withColumn("brought", so_far)
    return found.select(
        "LocationID", "day", "pickups", "dropoffs",
        (F.col("brought") - F.coalesce(F.lag("brought").over(days), F.lit(0))).alias("brought_in"),
        (F.col("last") + F.col("brought")).alias("free_cabs"),
    )


def zone_cab_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and day, the pickups that no cab already free in the zone could serve."""
    return cab_shortage(read_table(spark, data_dir, "green_trips"))
