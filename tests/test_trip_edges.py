"""The four trip questions on small made-up tables whose answers were worked out by hand."""

import datetime as dt

import pytest

from faresight.plans import trip_questions as tq


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up lookup: two IDs share a name, one name is NULL.
    zones = spark.createDataFrame(
        [(1, "Alpha"), (2, "Beta"), (3, "Beta"), (4, None), (5, "Gamma")], "LocationID bigint, Zone string"
    )
    # Made-up trips probing bounds, NULLs, shared names and unmatched keys.
    rows = [
        (0, "2025-11-01 00:00:00", 1, 2, 1.00, 2.0, 10.00),
        (1, "2025-12-01 00:00:00", 1, 3, 0.50, 9.0, 20.00),
        (2, "2025-10-31 23:59:59", 2, 1, 99.99, 1.0, 30.00),
        (3, "2025-11-18 00:00:00", 2, 1, 100.00, 0.0, 10.10),
        (4, "2025-11-18 23:59:59", 3, 1, None, 0.0, 20.20),
        (5, "2025-11-19 00:00:00", 1, 5, 1.01, None, 500.00),
        (6, "2025-11-18 12:00:00", 5, 1, 0.00, 1.0, None),
        (7, "2025-11-18 12:00:00", 4, 1, 2.00, 1.0, -5.00),
        (8, "2025-11-18 12:00:00", 99, 1, 3.00, 1.0, 900.00),
        (9, "2025-11-18 12:00:00", 1, None, 4.00, 50.0, 25.00),
    ]
    trips = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t), pu, do, d, tip, tot) for i, t, pu, do, d, tip, tot in rows],
        "trip_id bigint, lpep_pickup_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
        "trip_distance double, tip_amount double, total_amount double",
    )
    return trips, zones


def test_short_trips(edge):
    trips, _ = edge
    assert tq.count_short_trips(trips, "2025-11-01", "2025-12-01", 1.0).first()["count"] == 2


def test_longest_trips_order(edge):
    trips, _ = edge
    rows = tq.trips_under_bound(trips, 100).collect()
    assert [r.trip_distance for r in rows] == [99.99, 4.00, 3.00, 2.00, 1.01, 1.00, 0.50, 0.00]
    assert tq.longest_trip_day_of(trips, 100).first().pickup_day == dt.date(2025, 10, 31)


def test_revenue_by_zone(edge):
    trips, zones = edge
    got = [tuple(r) for r in tq.zone_revenue_on_day(trips, zones, "2025-11-18").collect()]
    assert got == [("Gamma", None), ("Beta", 30.3), ("Alpha", 25.0), (None, -5.0)]


def test_largest_tip(edge):
    trips, zones = edge
    got = [tuple(r) for r in tq.largest_tips_from_zone(trips, zones, "Alpha").collect()]
    assert got == [("Gamma", None), ("Beta", 9.0)]


def test_answer_row(edge):
    trips, zones = edge
    row = tq.answer_row(trips, zones).first()
    assert tuple(row) == (2, dt.date(2025, 10, 31), "Gamma", None)
