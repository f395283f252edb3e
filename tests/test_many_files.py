"""Tables of several files, and files that land late, under one name or with other columns."""

import os

import pytest
from pyspark.sql import functions as F
from faresight.functions.missing import nan_as_null
from faresight.operators.profiling import preview
from faresight.plans.yellow_loads import append_yellow_month
from faresight.sources.tables import read_with_row_index
from faresight.streaming import incremental_ingest, trip_streams


def test_row_index_runs_on_over_files(spark, odd, scratch_dir):
    trips = spark.read.parquet(f"{odd}/green_trips.parquet").limit(900)
    trips.repartition(3).write.parquet(f"{scratch_dir}/trips")
    indexed = read_with_row_index(spark, f"{scratch_dir}/trips")
    assert sorted(r[0] for r in indexed.select("index").collect()) == list(range(trips.count()))
    assert [r[0] for r in preview(indexed, 5).select("index").collect()] == [0, 1, 2, 3, 4]


def test_stream_dedupe_loses_no_distinct_row_of_many_files(spark, odd, scratch_dir):
    trips = spark.read.parquet(f"{odd}/green_trips.parquet").limit(6000)
    trips.repartition(6, F.rand(3)).write.parquet(f"{scratch_dir}/landing")
    for k, name in enumerate(sorted(n for n in os.listdir(f"{scratch_dir}/landing") if n.endswith(".parquet"))):
        # Landed weeks apart, so that the first files are long past the reader's usual age limit.
        os.utime(f"{scratch_dir}/landing/{name}", (1_700_000_000 + k * 20 * 86400,) * 2)
    trips = spark.read.parquet(f"{scratch_dir}/landing")
    kept = trip_streams.run_dedupe(spark, f"{scratch_dir}/landing", trips.schema, trip_streams.StreamPaths.under(scratch_dir), batch_bytes=1)
    expected = nan_as_null(trips).distinct()
    assert expected.exceptAll(kept.distinct()).isEmpty()
    assert kept.distinct().count() == expected.count()


def test_files_of_one_name_load_once(spark, scratch_dir):
    # Made-up files: the same name in two folders, in one micro-batch, and again later.
    header = ",".join(incremental_ingest.YELLOW_COLUMNS)
    line = "1,2021-01-01 00:00:00,2021-01-01 00:10:00,1,2.5,1,N,1,2,1,5,0,0,1,0,0,6,0"
    paths = incremental_ingest.IngestPaths.under(scratch_dir, landing=f"{scratch_dir}/landing/*/*")
    for folder in ("a", "b", "c"):
        os.makedirs(f"{scratch_dir}/landing/{folder}")
        with open(f"{scratch_dir}/landing/{folder}/yellow_tripdata_2021-01_x.csv", "w") as f:
            f.write(f"{header}\n{line}\n")
        if folder != "a":
            incremental_ingest.ingest_landed(spark, paths, max_files_per_trigger=2)
            assert incremental_ingest.loaded_rows(spark, paths).count() == 1


def test_months_append_in_any_order(spark, odd):
    one = append_yellow_month(spark, odd, ((2021, 1), (2021, 2), (2021, 3)))
    other = append_yellow_month(spark, odd, ((2021, 3), (2021, 2), (2021, 1)))
    assert set(one.columns) == set(other.columns)
    assert one.count() == other.count() > 0
    assert one.select(sorted(one.columns)).exceptAll(other.select(sorted(one.columns))).isEmpty()
