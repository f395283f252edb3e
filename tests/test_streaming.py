"""Streaming jobs: drained results equal the batch results; restarts add nothing."""

import os

from pyspark.sql import functions as F
from faresight.plans import green_reports as gr
from faresight.plans import yellow_loads as yl
from faresight.sources.tables import read_table
from faresight.streaming import trip_streams as ts
from faresight.streaming.incremental_ingest import IngestPaths, ingest_landed, loaded_rows, quarantined_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_counts_equal_batch_and_survive_restart(spark, sf001, scratch_dir):
    paths = ts.StreamPaths.under(scratch_dir)
    first = ts.streaming_daily_trip_counts(spark, sf001, paths)
    expected = gr.daily_trip_summary(spark, sf001).select("pickup_date", "trips", "revenue")
    assert _rows(first) == _rows(expected)
    again = ts.streaming_daily_trip_counts(spark, sf001, paths)
    assert _rows(again) == _rows(expected)


def test_hourly_windows_and_zone_revenue(spark, sf001, scratch_dir):
    hourly = ts.streaming_hourly_zone_revenue(spark, sf001, ts.StreamPaths.under(f"{scratch_dir}/h"))
    batch = gr.hourly_pickups_by_zone(spark, sf001)
    assert _rows(hourly.select("window_start", "PULocationID", "trips")) == _rows(batch)
    zones = ts.streaming_zone_revenue(spark, sf001, ts.StreamPaths.under(f"{scratch_dir}/z"))
    trips, lookup = read_table(spark, sf001, "green_trips"), read_table(spark, sf001, "taxi_zones")
    joined = trips.join(lookup, trips.PULocationID == lookup.LocationID)
    expected = joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("trips"))
    assert _rows(zones.select("Zone", "trips")) == _rows(expected)


def _write_lines(path, lines, gz=False):
    import gzip

    data = ("\n".join(lines) + "\n").encode()
    with (gzip.open if gz else open)(path, "wb") as f:
        f.write(data)


def test_incremental_ingest_loads_each_file_once(spark, sf001, scratch_dir):
    table = read_table(spark, sf001, "yellow_csv_lines")
    by_file = {}
    for r in table.orderBy("file_name", "line_number").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    paths = IngestPaths.under(scratch_dir)
    os.makedirs(paths.landing)
    names = sorted(by_file)
    for i, name in enumerate(names):
        _write_lines(f"{paths.landing}/{name}", by_file[name], gz=name.endswith(".gz"))
        os.utime(f"{paths.landing}/{name}", (1_600_000_000 + i, 1_600_000_000 + i))
        if i == 1:
            reported = ingest_landed(spark, paths).batches
    reported += ingest_landed(spark, paths).batches
    assert ingest_landed(spark, paths).batches == []
    expected = yl.clean_trips(table).select("file_name", "line_number", *yl.YELLOW_COLUMNS)
    got = loaded_rows(spark, paths)
    assert got.count() == expected.count() == sum(b["rows_loaded"] for b in reported)
    assert got.exceptAll(expected).count() == 0
    bad = {(r.file_name, r.line_number) for r in quarantined_lines(spark, paths).collect()}
    assert bad == {(r.file_name, r.line_number) for r in yl.bad_lines(table).collect()}


def test_hourly_windows_over_several_files_within_lateness_bound(spark, sf001, scratch_dir):
    import datetime as dt

    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/green_trips.parquet")
    n = table.num_rows
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    pieces = 6
    for i in range(pieces):
        lo, hi = i * n // pieces, (i + 1) * n // pieces
        path = f"{landing}/part_{i:02d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    paths = ts.StreamPaths.under(f"{scratch_dir}/hourly")
    got = {
        (r.window_start, r.PULocationID): r.trips
        for r in ts.run_hourly_zone_revenue(spark, landing, spark.read.parquet(landing).schema, paths, batch_bytes=1).collect()
    }
    pickups = table.column("lpep_pickup_datetime").to_pylist()
    zones = table.column("PULocationID").to_pylist()
    exact, late_windows, running_max = {}, set(), None
    for pickup, zone in zip(pickups, zones):
        key = (pickup.replace(minute=0, second=0, microsecond=0), zone)
        exact[key] = exact.get(key, 0) + 1
        if running_max is not None and pickup < running_max - dt.timedelta(hours=2):
            late_windows.add(key)
        running_max = pickup if running_max is None else max(running_max, pickup)
    for key, count in exact.items():
        if key in late_windows:
            assert got.get(key, 0) <= count
        else:
            assert got.get(key) == count, key
    assert set(got) <= set(exact)


def test_hourly_rerun_with_nothing_new_gives_the_same_result(spark, sf001, scratch_dir):
    paths = ts.StreamPaths.under(scratch_dir)
    first = _rows(ts.streaming_hourly_zone_revenue(spark, sf001, paths))
    again = _rows(ts.streaming_hourly_zone_revenue(spark, sf001, paths))
    assert first == again
    assert len(first) == len({(r[0], r[1]) for r in first})


def test_stream_dedupe_keeps_late_rows(spark, sf001, scratch_dir):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Two landed files: recent trips, then a repeat of one of them plus trips from weeks earlier
    # (behind the watermark) that appear twice. Made up from real rows with shifted times.
    rows = pq.read_table(f"{sf001}/green_trips.parquet").slice(0, 3).to_pylist()
    recent = [dict(r, lpep_pickup_datetime=dt.datetime(2025, 11, 10, 12 + i)) for i, r in enumerate(rows[:2])]
    old = dict(rows[2], lpep_pickup_datetime=dt.datetime(2025, 11, 1, 0))
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    schema = pq.read_schema(f"{sf001}/green_trips.parquet")
    for i, batch in enumerate([recent, [recent[1], old, old]]):
        path = f"{landing}/part_{i}.parquet"
        pq.write_table(pa.Table.from_pylist(batch, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = ts.run_dedupe(spark, landing, spark.read.parquet(landing).schema, ts.StreamPaths.under(f"{scratch_dir}/d"), batch_bytes=1)
    got = sorted(r.lpep_pickup_datetime for r in out.collect())
    assert got == [dt.datetime(2025, 11, 1, 0), dt.datetime(2025, 11, 10, 12), dt.datetime(2025, 11, 10, 13)]


def test_small_files_share_a_micro_batch(spark, sf0001, scratch_dir):
    trips = read_table(spark, sf0001, "green_trips")
    trips.repartition(12).write.parquet(f"{scratch_dir}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        paths = ts.StreamPaths.under(f"{scratch_dir}/daily")
        counts = ts.run_daily_counts(spark, f"{scratch_dir}/landing", trips.schema, paths)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(r.trips for r in counts.collect()) == trips.count()
    assert [n for n in os.listdir(paths.output) if n.startswith("batch_id=")] == ["batch_id=0"]
    assert len([n for n in os.listdir(f"{paths.checkpoint}/state/0") if n.isdigit()]) <= spark.sparkContext.defaultParallelism


def test_stream_dedupe_goes_on_after_a_restart(spark, sf0001, scratch_dir):
    trips = read_table(spark, sf0001, "green_trips").orderBy("lpep_pickup_datetime").limit(50)
    paths = ts.StreamPaths.under(f"{scratch_dir}/kept")
    for _ in range(3):  # the same trips land again and again
        trips.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        kept = ts.run_dedupe(spark, f"{scratch_dir}/landing", trips.schema, paths, hours=24 * 365, batch_bytes=1)
        assert kept.count() == trips.distinct().count()


def test_small_csv_files_load_together(spark, scratch_dir):
    # Made-up files of one trip each.
    paths = IngestPaths.under(scratch_dir)
    os.makedirs(paths.landing)
    line = "1,2021-01-01 00:00:00,2021-01-01 00:10:00,1,2.5,1,N,1,2,1,5,0,0,1,0,0,6,0"
    for k in range(5):
        _write_lines(f"{paths.landing}/yellow_tripdata_2021-01_{k}.csv", [",".join(yl.YELLOW_COLUMNS), line])
    assert [(b["files"], b["rows_loaded"]) for b in ingest_landed(spark, paths).batches] == [(5, 5)]
    assert loaded_rows(spark, paths).count() == 5
