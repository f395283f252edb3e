"""Physical plans: pushdown, pruning, broadcast joins, partial limits, no Python in the hot path;
and results that do not depend on how the input is partitioned."""

import pytest

from faresight.plans import green_reports as gr
from faresight.plans import trip_questions as tq
from faresight.plans import yellow_loads as yl
from faresight.plans import zone_reports as zr
from faresight.sources.tables import read_table


def plan_of(df) -> str:
    """The formatted physical plan (operators, pushed filters, read schemas)."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_time_range_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(tq.short_trip_count(spark, sf001))
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "LessThanOrEqual(trip_distance,1.0)" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_zone_questions_aggregate_before_a_broadcast_lookup(spark, sf001):
    plan = plan_of(tq.revenue_by_pickup_zone(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the trip side is reduced to one partial aggregate per zone ID before the join
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_sum" in plan[join_at:]


def test_top_k_per_zone_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(gr.longest_trips_per_zone(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_plans_as_take_ordered(spark, sf001):
    plan = plan_of(tq.longest_trip_day(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [tq.revenue_by_pickup_zone, tq.largest_tip_by_dropoff_zone, gr.rolling_7day_zone_revenue, zr.top_zone_pairs_by_revenue],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_typing_stays_in_the_jvm_and_broadcasts_headers(spark, sf001):
    plan = plan_of(yl.file_reconciliation(read_table(spark, sf001, "yellow_csv_lines")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job",
    [gr.daily_trip_summary, zr.revenue_by_borough, gr.zone_revenue_share_by_day, gr.ratecode_summary, tq.revenue_by_pickup_zone],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    baseline = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert other == baseline


def test_join_past_the_broadcast_bound_is_a_shuffle_join(spark, sf001):
    from faresight.operators.relational import bounded_broadcast

    trips = read_table(spark, sf001, "green_trips").select("PULocationID")
    zones = read_table(spark, sf001, "taxi_zones").select("LocationID", "Zone")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = trips.join(bounded_broadcast(zones, 1000), trips.PULocationID == zones.LocationID)
        large = trips.join(bounded_broadcast(zones, 10), trips.PULocationID == zones.LocationID)
        assert "BroadcastHashJoin" in plan_of(small)
        assert "SortMergeJoin" in plan_of(large) and "BroadcastHashJoin" not in plan_of(large)
        assert small.count() == large.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_chunk_numbers(spark):
    from faresight.operators.csv_typing import with_chunk_number

    rows = spark.range(250).withColumnRenamed("id", "index")
    counts = {r.chunk: r["count"] for r in with_chunk_number(rows, 100).groupBy("chunk").count().collect()}
    assert counts == {0: 100, 1: 100, 2: 50}


def test_zone_names_are_added_without_shuffling_trips(spark, sf001):
    trips, zones = read_table(spark, sf001, "green_trips"), read_table(spark, sf001, "taxi_zones")
    plan = plan_of(zr.with_zone_names(trips, zones))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
