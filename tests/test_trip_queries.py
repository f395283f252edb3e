"""Trip questions and trip reports: Spark results equal the result SQL run in DuckDB."""

import pytest

from faresight.plans import green_reports as gr
from faresight.plans import trip_questions as tq
from faresight.plans import zone_reports as zr
from tests.oracle import assert_same, duck

UNORDERED = [
    (gr.daily_trip_summary, gr.DAILY_TRIP_SUMMARY_SQL),
    (gr.surcharge_totals_by_day, gr.SURCHARGE_TOTALS_BY_DAY_SQL),
    (gr.refund_trips_by_day, gr.REFUND_TRIPS_BY_DAY_SQL),
    (gr.hourly_pickups_by_zone, gr.HOURLY_PICKUPS_BY_ZONE_SQL),
    (gr.zone_pair_trip_counts, gr.ZONE_PAIR_TRIP_COUNTS_SQL),
    (gr.trip_duration_by_zone, gr.TRIP_DURATION_BY_ZONE_SQL),
    (gr.vendor_daily_summary, gr.VENDOR_DAILY_SUMMARY_SQL),
    (gr.longest_trips_per_zone, gr.LONGEST_TRIPS_PER_ZONE_SQL),
    (gr.zone_revenue_share_by_day, gr.ZONE_REVENUE_SHARE_BY_DAY_SQL),
    (gr.rolling_7day_zone_revenue, gr.ROLLING_7DAY_ZONE_REVENUE_SQL),
    (gr.busiest_hour_per_zone, gr.BUSIEST_HOUR_PER_ZONE_SQL),
    (gr.fare_per_mile_by_zone, gr.FARE_PER_MILE_BY_ZONE_SQL),
    (gr.tip_share_by_payment_type, gr.TIP_SHARE_BY_PAYMENT_TYPE_SQL),
    (gr.passenger_count_distribution, gr.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (gr.ratecode_summary, gr.RATECODE_SUMMARY_SQL),
    (gr.store_and_forward_share_by_vendor, gr.STORE_AND_FORWARD_SHARE_BY_VENDOR_SQL),
    (gr.dropoff_before_pickup, gr.DROPOFF_BEFORE_PICKUP_SQL),
    (gr.distance_outliers_by_zone, gr.DISTANCE_OUTLIERS_BY_ZONE_SQL),
    (gr.green_rows_outside_month, gr.GREEN_ROWS_OUTSIDE_MONTH_SQL),
    (gr.fare_total_mismatch, gr.FARE_TOTAL_MISMATCH_SQL),
    (zr.revenue_by_borough, zr.REVENUE_BY_BOROUGH_SQL),
    (zr.unmatched_zone_trips, zr.UNMATCHED_ZONE_TRIPS_SQL),
    (zr.airfield_trips, zr.AIRFIELD_TRIPS_SQL),
    (zr.zone_lookup_conflicts, zr.ZONE_LOOKUP_CONFLICTS_SQL),
    (zr.trips_with_zone_names, zr.TRIPS_WITH_ZONE_NAMES_SQL),
    (tq.short_trip_count, tq.SHORT_TRIP_COUNT_SQL),
    (gr.trip_speed_by_hour, gr.TRIP_SPEED_BY_HOUR_SQL),
    (gr.tip_rate_by_pickup_zone, gr.TIP_RATE_BY_PICKUP_ZONE_SQL),
]

ORDERED = [
    (tq.revenue_by_pickup_zone, tq.REVENUE_BY_PICKUP_ZONE_SQL),
    (tq.top_revenue_pickup_zone, tq.TOP_REVENUE_PICKUP_ZONE_SQL),
    (tq.longest_trip_day, tq.LONGEST_TRIP_DAY_SQL),
    (zr.top_zone_pairs_by_revenue, zr.TOP_ZONE_PAIRS_BY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_result_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_result_sql_in_order(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=True)


def test_longest_trips_order(spark, sf001):
    rows = tq.longest_trips(spark, sf001).collect()
    keys = [(-r.trip_distance, r.lpep_pickup_datetime) for r in rows]
    assert keys == sorted(keys)
    assert all(r.trip_distance < 100 for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_largest_tips_by_plain_reading(spark, request, folder):
    import math

    data_dir = request.getfixturevalue(folder)
    zones = [(r.LocationID, r.Zone) for r in spark.read.parquet(f"{data_dir}/taxi_zones.parquet").collect()]
    trips = spark.read.parquet(f"{data_dir}/green_trips.parquet").select("PULocationID", "DOLocationID", "tip_amount")
    start = {i for i, name in zones if name == tq.TIP_PICKUP_ZONE}
    largest = {}
    for pickup, dropoff, tip in trips.collect():
        tip = None if tip is None or math.isnan(tip) else tip
        for i, name in zones:
            if pickup in start and dropoff is not None and i == dropoff:
                best = largest.setdefault(name, None)
                largest[name] = tip if best is None else best if tip is None else max(best, tip)
    expected = sorted(largest.items(), key=lambda x: (x[1] is not None, -(x[1] or 0), x[0] is None, x[0] or ""))
    assert [tuple(r) for r in tq.largest_tip_by_dropoff_zone(spark, data_dir).collect()] == expected
    assert tq.top_tip_dropoff_zone(spark, data_dir).first().Zone == expected[0][0]
    answers = tq.trip_answers(spark, data_dir).first()
    assert answers.top_tip_zone == expected[0][0]
    assert answers.short_trips == tq.short_trip_count(spark, data_dir).first()[0]
