"""Fact table, trips under way, free cabs and the demand forecast, against plain readings."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faresight.operators.relational import ts_literal
from faresight.plans import demand_forecast, fleet_reports, trip_facts
from faresight.plans.yellow_loads import clean_trips
from faresight.sources.tables import read_table

DAY = dt.timedelta(days=1)


def midnight(t):
    return dt.datetime(t.year, t.month, t.day)


def plain_peaks(trips):
    trips = [(a, b) for a, b, *_ in trips if a < b]
    out = {}
    for day in {midnight(a) + k * DAY for a, b in trips for k in range((midnight(b) - midnight(a)).days + 1)}:
        for at in sorted({day, *(a for a, _ in trips if midnight(a) == day)}):
            n = sum(a <= at < b for a, b in trips)
            if n > out.get(day.date(), (0, None))[0]:
                out[day.date()] = (n, at)
    return sorted((day, *x) for day, x in out.items())


def plain_shortage(trips):
    events = []
    for a, b, up, off in trips:
        if a < b:
            events += [(b, 0, off), (a, 1, up)]
    free, found = Counter(), defaultdict(lambda: [0, 0, 0, 0])
    for at, start, zone in sorted(events):
        row = found[zone, at.date()]
        row[start ^ 1] += 1
        free[zone] += -1 if start else 1
        if free[zone] < 0:
            free[zone], row[2] = 0, row[2] + 1
        row[3] = free[zone]
    return sorted((*key, *row) for key, row in found.items())


def invented_trips(seed):
    r = random.Random(seed)
    start = dt.datetime(2025, 11, 3)
    trips = []
    for _ in range(250):
        a = start + dt.timedelta(minutes=10 * r.randrange(6 * 24 * 12))
        trips.append((a, a + dt.timedelta(minutes=10 * r.choice([-3, 0, 1, 2, 5, 40, 144])), r.randrange(4), r.randrange(5)))
    long = dt.datetime(2025, 12, 24, 23)
    return trips + trips[:9] + [(long, long + 5 * DAY, 1, 1), (dt.datetime(2008, 12, 31, 23), dt.datetime(2009, 1, 1), 2, 3)]


@pytest.mark.parametrize("seed", [1, 2])
def test_under_way_and_free_cabs(spark, seed):
    trips = invented_trips(seed)
    schema = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
    table = spark.createDataFrame(trips, schema).repartition(5)
    assert sorted(map(tuple, fleet_reports.peak_under_way(table).collect())) == plain_peaks(trips)
    assert sorted(map(tuple, fleet_reports.cab_shortage(table).collect())) == plain_shortage(trips)
    assert fleet_reports.peak_under_way(table.limit(0)).count() == 0


def test_shortage_of_the_table(spark, odd):
    columns = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    trips = [tuple(r) for r in read_table(spark, odd, "green_trips").select(columns).collect()]
    assert sorted(map(tuple, fleet_reports.zone_cab_shortage(spark, odd).collect())) == plain_shortage(trips)


def test_facts_hold_each_trip_once(spark, odd, scratch_dir):
    facts = trip_facts.build_trip_fact_table(spark, odd, f"{scratch_dir}/facts").cache()
    green, yellow = read_table(spark, odd, "green_trips"), clean_trips(read_table(spark, odd, "yellow_csv_lines"))
    copies = {r.color: r.copies for r in facts.groupBy("color").agg(F.sum("copies").alias("copies")).collect()}
    assert copies == {"green": green.count(), "yellow": yellow.count()}
    assert facts.count() == facts.select("trip_id").distinct().count() == facts.drop("trip_id", "copies").distinct().count()
    # Half of the trips in another order have the ids they had before.
    half = trip_facts.distinct_trips(trip_facts.common_trips(green.where("VendorID = 2").orderBy("total_amount"), "green", "lpep"))
    columns = [c for c in facts.columns if c != "copies"]
    assert half.select(columns).exceptAll(facts.select(columns)).isEmpty()


def test_yellow_lines_are_typed_once(spark, odd, scratch_dir, monkeypatch):
    plans = []
    deal = trip_facts.distinct_trips

    def seen(*tables):
        plans.extend(t._jdf.queryExecution().optimizedPlan().toString() for t in tables)
        return deal(*tables)

    monkeypatch.setattr(trip_facts, "distinct_trips", seen)
    trip_facts.build_trip_fact_table(spark, odd, f"{scratch_dir}/typed_once")
    yellow, stored, typing = plans[0].partition("InMemoryRelation")
    assert stored and "RLIKE" in typing and "RLIKE" not in yellow


def test_trips_are_shuffled_once(spark, odd, scratch_dir):
    trips = trip_facts.common_trips(read_table(spark, odd, "green_trips"), "green", "lpep")
    facts = trip_facts.distinct_trips(trips)
    assert facts._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    facts.collect()
    plan = facts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange ") == 1, plan


def test_ids_follow_values_not_spellings(spark):
    rows = [("N", 0.0, None, 1), ("N", -0.0, float("nan"), 1), (None, 0.0, None, 1), ("", 0.0, None, 1), ("N", None, 0.0, 1), ("N", 0.0, None, None)]
    table = spark.createDataFrame(rows, "store_and_fwd_flag string, extra double, mta_tax double, VendorID long")
    table = table.withColumns({f"lpep_{c}_datetime": ts_literal("2025-11-01") for c in ("pickup", "dropoff")})
    found = trip_facts.distinct_trips(trip_facts.common_trips(table, "green", "lpep")).collect()
    assert sorted(r.copies for r in found) == [1, 1, 1, 1, 2]
    assert len({r.trip_id for r in found}) == 5


def test_forecast_beats_last_week(spark, sf001):
    trips = read_table(spark, sf001, "green_trips")
    found = {(r.PULocationID, r.pickup_hour): r for r in demand_forecast.zone_demand_forecast(spark, sf001).collect()}
    start = demand_forecast.START
    seen = Counter((r.z, r.t.replace(minute=0, second=0, microsecond=0)) for r in trips.selectExpr("PULocationID z", "lpep_pickup_datetime t").collect())
    zones = {z for z, t in seen if t < start}
    assert set(found) == {(z, start + dt.timedelta(hours=h)) for z in zones for h in range(168)}
    assert all(r.actual == seen[key] and r.forecast >= 0 and not math.isnan(r.forecast) for key, r in found.items())
    ours = sum((r.forecast - r.actual) ** 2 for r in found.values())
    repeat = sum((seen[z, t - 7 * DAY] - r.actual) ** 2 for (z, t), r in found.items())
    assert ours <= 0.9**2 * repeat
    before = demand_forecast.forecast_week(trips.where(F.col("lpep_pickup_datetime") < ts_literal(start)))
    assert {(r.PULocationID, r.pickup_hour): r.forecast for r in before.collect()} == {k: r.forecast for k, r in found.items()}
