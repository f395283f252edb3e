"""Hourly pickups of every zone for the coming week, forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.relational import hour_start, in_half_open, ts_literal
from faresight.sources.tables import read_table

START = dt.datetime(2025, 11, 22)
HISTORY_WEEKS = 3
#: Weeks of history that the zone's expected share of the common weekly profile counts for.
PRIOR_WEEKS = 10.0
WEEK_HOURS = 168


def _slot(at: F.Column, start: dt.datetime) -> F.Column:
    """Hours from ``start``, counted round the week."""
    return F.pmod(F.timestamp_diff("HOUR", ts_literal(start), hour_start(at)), F.lit(WEEK_HOURS)).cast("int")


def forecast_week(
    trips: DataFrame, start: dt.datetime = START, weeks: int = HISTORY_WEEKS, prior_weeks: float = PRIOR_WEEKS
) -> DataFrame:
    """``PULocationID, pickup_hour, forecast`` for the week from ``start``, a full hour.

    Only trips picked up before ``start`` count. The hours of a week have a common profile; a zone's level
    times this profile is what it should see in an hour. Its own counts in that hour of the last ``weeks``
    weeks, hours without trips included, move the forecast away from there, the more so the more weeks
    there are. Every zone with any earlier trip has all 168 hours.
    """
    past = trips.where(F.col("lpep_pickup_datetime") < ts_literal(start))
    zones = past.select("PULocationID").distinct()
    recent = past.where(in_half_open(F.col("lpep_pickup_datetime"), start - dt.timedelta(weeks=weeks), start))
    counts = recent.groupBy("PULocationID", _slot(F.col("lpep_pickup_datetime"), start).alias("slot")).agg(F.count("*").alias("n"))
    levels = counts.groupBy("PULocationID").agg(F.sum("n").alias("level"))
    profile = counts.groupBy("slot").agg(F.sum("n").alias("of_slot"))
    total = counts.agg(F.sum("n").alias("of_all"))
    grid = zones.select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    # 168 rows and one row: small whatever the input.
    found = grid.join(F.broadcast(profile), "slot", "left").join(levels, "PULocationID", "left")
    found = found.join(counts, ["PULocationID", "slot"], "left").join(F.broadcast(total), F.lit(True), "left")
    expected = F.coalesce(F.col("level") * F.col("of_slot") / F.col("of_all") / weeks, F.lit(0.0))
    forecast = (F.coalesce("n", F.lit(0)) + prior_weeks * expected) / (weeks + prior_weeks)
    hour = F.timestamp_add("HOUR", F.col("slot"), ts_literal(start))
    return found.select("PULocationID", hour.alias("pickup_hour"), forecast.cast("double").alias("forecast"))


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: dt.datetime = START) -> DataFrame:
    """The forecast of every zone and hour of the week from ``start`` beside the pickups that came."""
    trips = read_table(spark, data_dir, "green_trips")
    came = trips.where(in_half_open(F.col("lpep_pickup_datetime"), start, start + dt.timedelta(weeks=1)))
    came = came.groupBy("PULocationID", hour_start(F.col("lpep_pickup_datetime")).alias("pickup_hour")).agg(F.count("*").alias("actual"))
    found = forecast_week(trips, start).join(came, ["PULocationID", "pickup_hour"], "left")
    return found.select("PULocationID", "pickup_hour", "forecast", F.coalesce("actual", F.lit(0)).alias("actual"))
