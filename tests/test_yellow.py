"""Yellow CSV jobs checked against a plain-Python reading of the same lines."""

import pytest
from pyspark.sql import functions as F

from faresight.functions.csv_text import csv_fields
from faresight.operators import csv_typing
from faresight.plans import yellow_loads as yl
from faresight.schemas import MISSING_MARKER_WORDS
from faresight.session import run_database
from faresight.sources.tables import read_table
from tests import brute_yellow as brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def lines(request, spark):
    data_dir = request.getfixturevalue(request.param)
    df = read_table(spark, data_dir, "yellow_csv_lines")
    return df, brute.files(df.collect())


def test_field_splitting_matches_csv_module(spark):
    # Made-up lines covering quoting corner cases.
    samples = [",a", "a,", "", '"x ""y"", z",1', '"N",NA,"",x', "1,2,3", '"' + 'a,""b"" ' * 500 + '",z']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [brute.fields(s) for s in samples]


def test_quarantine_and_reconciliation(spark, lines):
    df, files = lines
    expected_bad = set()
    expected_counts = {}
    for name, (header, data) in files.items():
        bad = 0
        for number, line in data:
            is_bad, column, _ = brute.check_line(header, line)
            if is_bad:
                bad += 1
                expected_bad.add((name, number, line, column))
        expected_counts[name] = (len(data), len(data) - bad, bad)
    got_bad = {tuple(r) for r in yl.bad_lines(df).collect()}
    assert got_bad == expected_bad
    got_counts = {r.file_name: (r.data_lines, r.loaded, r.rejected) for r in yl.file_reconciliation(df).collect()}
    assert got_counts == expected_counts


def test_good_and_bad_lines_are_split_in_one_reading(spark, monkeypatch):
    # Made-up lines: "a" is text in a bad line only, "b" outside a line of the wrong width is a number.
    text = ["VendorID,a,b,empty", "1,5,7,", "x,five,8.5,NA", "2,NA,9,", "3,4,text", "1,5,7,"]
    df = spark.createDataFrame([("made.csv", i, t) for i, t in enumerate(text)], "file_name string, line_number long, line string")
    read, readings = csv_typing.data_rows, []
    monkeypatch.setattr(csv_typing, "data_rows", lambda lines: readings.append(1) or read(lines))
    database = run_database(spark, "split_test")
    yl.split_good_and_bad(df, f"{database}.good", f"{database}.bad")
    good = spark.table(f"{database}.good")
    assert dict(good.dtypes) | {"a": "string", "b": "double", "empty": "double"} == dict(good.dtypes)
    rows = [tuple(r) for r in good.select("index", "VendorID", "a", "b", "empty").orderBy("index").collect()]
    assert rows == [(0, 1, "5", 7.0, None), (2, 2, None, 9.0, None), (4, 1, "5", 7.0, None)]
    bad = [tuple(r) for r in spark.table(f"{database}.bad").orderBy("line_number").collect()]
    assert bad == [("made.csv", 2, text[2], "VendorID"), ("made.csv", 4, text[4], None)]
    assert len(readings) == 1


def test_typed_rows_match(spark, lines):
    df, files = lines
    expected = {}
    for name, (header, data) in files.items():
        for number, line in data:
            is_bad, _, values = brute.check_line(header, line)
            if not is_bad:
                expected[(name, number - 1)] = values
    got = yl.clean_trips(df).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.file_name, r["index"])]
        for column, value in want.items():
            assert r[column] == value, (r.file_name, r["index"], column, r[column], value)


def test_inferred_types_and_marker_counts(spark, lines):
    df, files = lines
    types, markers = {}, {}
    for name, (header, data) in files.items():
        rows = [brute.fields(line) for _, line in data]
        rows = [r for r in rows if len(r) == len(header)]
        for pos, column in enumerate(header):
            values = [r[pos] for r in rows]
            types[(name, pos)] = (column, brute.infer(values))
            markers[(name, column)] = (
                sum(v == "" for v in values),
                sum(v in MISSING_MARKER_WORDS for v in values),
            )
    got_types = {(r.file_name, r.position): (r.column_name, r.inferred_type) for r in yl.inferred_types(df).collect()}
    assert got_types == types
    got_markers = {(r.file_name, r.column_name): (r.empty, r.marker) for r in yl.marker_counts(df).collect()}
    assert got_markers == markers


def test_row_index_and_chunks(spark, lines):
    df, files = lines
    got = {(r.file_name, r["index"]): r.line for r in yl.row_index(df).collect()}
    expected = {(name, number - 1): line for name, (_, data) in files.items() for number, line in data}
    assert got == expected
    chunks = {(r.file_name, r.chunk): r.rows for r in yl.chunk_sizes(df, 1000).collect()}
    for name, (_, data) in files.items():
        n = len(data)
        for c in range((n + 999) // 1000):
            assert chunks.pop((name, c)) == min(1000, n - c * 1000)
    assert not chunks


def test_header_layouts(spark, lines):
    df, files = lines
    for r in yl.header_layouts(df).collect():
        header = files[r.file_name][0]
        assert r.header_columns == header
        assert r.same_order == (header == yl.YELLOW_COLUMNS)
        assert r.undeclared == [c for c in header if c not in yl.YELLOW_COLUMNS]
        assert r.absent == [c for c in yl.YELLOW_COLUMNS if c not in header]


def test_month_load_replaces_and_fails_whole(spark, sf001):
    database = "yellow_load_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.yellow_taxi_data"
    lines = read_table(spark, sf001, "yellow_csv_lines")
    first = yl.load_month(lines, 2021, 1, table)
    assert first.rows == spark.table(table).count()
    assert "airport_fee" in spark.table(table).columns
    second = yl.load_month(lines, 2021, 2, table)
    months = {r.m for r in spark.table(table).select(F.substring("file_name", 17, 7).alias("m")).distinct().collect()}
    assert months == {"2021-02"} and second.rows == spark.table(table).count()
    with pytest.raises(Exception):
        yl.load_month(lines, 2021, 3, table)
    assert spark.table(table).count() == second.rows
    with pytest.raises(yl.BadInputError):
        yl.load_month(lines, 2021, 13, table)
    with pytest.raises(yl.BadInputError):
        yl.load_month(lines, 2021, 1, table, chunk_size=0)


def test_append_keeps_duplicates(spark, sf001):
    database = "yellow_append_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.yellow_taxi_data"
    lines = read_table(spark, sf001, "yellow_csv_lines")
    report = yl.append_months(lines, [(2021, 1), (2021, 2), (2021, 3), (2021, 1)], table)
    assert [step for step, _ in report.failed_steps] == [(2021, 3)]
    result = spark.table(table)
    jan = yl.typed_trips(yl.month_files(lines, 2021, 1)).count()
    feb = yl.typed_trips(yl.month_files(lines, 2021, 2)).count()
    assert result.count() == 2 * jan + feb
    assert result.where(F.col("file_name").contains("2021-02")).where(F.col("airport_fee").isNotNull()).count() == 0


def test_odd_header_names_are_kept(spark):
    from faresight.operators.csv_typing import typed_rows

    # Made-up file whose header has a dotted name, an empty name and a quoted name.
    lines = spark.createDataFrame(
        [("f.csv", 0, 'a,b.c,,"d e"'), ("f.csv", 1, "1,2.5,x,y"), ("f.csv", 2, "2,NA,,z")],
        "file_name string, line_number bigint, line string",
    )
    rows = typed_rows(lines, {"a": "bigint"}, strict=True)
    assert rows.columns == ["file_name", "index", "a", "b.c", "", "d e"]
    assert dict(rows.dtypes)["b.c"] == "double"
    assert [tuple(r) for r in rows.orderBy("index").collect()] == [
        ("f.csv", 0, 1, 2.5, "x", "y"),
        ("f.csv", 1, 2, None, None, "z"),
    ]


def test_header_only_month_gives_empty_typed_table(spark, sf001):
    database = "yellow_empty_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    lines = read_table(spark, sf001, "yellow_csv_lines").where("file_name = 'yellow_tripdata_2021-02_00099.csv.gz'")
    report = yl.load_month(lines, 2021, 2, f"{database}.yellow_taxi_data")
    table = spark.table(f"{database}.yellow_taxi_data")
    assert report.rows == 0 and table.count() == 0
    assert table.columns == ["file_name", "index", *yl.YELLOW_COLUMNS]
    assert dict(table.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_yellow_answers_match_brute_force(spark, sf001):
    import datetime as dt
    from decimal import Decimal

    import pyarrow.parquet as pq

    table = read_table(spark, sf001, "yellow_csv_lines")
    files = brute.files(yl.month_files(table, 2021, 1).collect())
    trips = []
    for _, (header, data) in files.items():
        for _, line in data:
            is_bad, _, values = brute.check_line(header, line)
            if not is_bad:
                trips.append(values)
    zones = pq.read_table(f"{sf001}/taxi_zones.parquet").to_pylist()
    by_id = {}
    for z in zones:
        by_id.setdefault(z["LocationID"], []).append(z["Zone"])

    def first(groups):
        # largest value first with NULL first, then name ascending with NULL last
        ordered = sorted(groups.items(), key=lambda kv: (kv[1] is not None, -(kv[1] or 0), kv[0] is None, kv[0] or ""))
        return ordered[0][0] if ordered else None

    short = sum(
        1 for t in trips
        if t.get("tpep_pickup_datetime") and dt.datetime(2021, 1, 1) <= t["tpep_pickup_datetime"] < dt.datetime(2021, 2, 1)
        and t.get("trip_distance") is not None and t["trip_distance"] <= 1.0
    )
    under = [t for t in trips if t.get("trip_distance") is not None and t["trip_distance"] < 100]
    best = min(under, key=lambda t: (-t["trip_distance"], t["tpep_pickup_datetime"] is None, t["tpep_pickup_datetime"]))
    revenue = {}
    for t in trips:
        p = t.get("tpep_pickup_datetime")
        if p and dt.datetime(2021, 1, 15) <= p < dt.datetime(2021, 1, 16):
            for name in by_id.get(t.get("PULocationID"), []):
                amount = t.get("total_amount")
                if amount is None:
                    revenue.setdefault(name, None)
                else:
                    revenue[name] = (revenue.get(name) or Decimal(0)) + Decimal(str(amount))
    pickup_ids = {z["LocationID"] for z in zones if z["Zone"] == "Harlow Creek North"}
    tips = {}
    for t in trips:
        if t.get("PULocationID") in pickup_ids:
            for name in by_id.get(t.get("DOLocationID"), []):
                tip = t.get("tip_amount")
                tips[name] = tip if tips.get(name) is None else (max(tips[name], tip) if tip is not None else tips[name])
                tips.setdefault(name, None)
    row = yl.yellow_trip_answers(spark, sf001).first()
    assert row.short_trips == short
    assert row.longest_trip_day == best["tpep_pickup_datetime"].date()
    assert row.top_revenue_zone == first(revenue)
    assert row.top_tip_zone == first(tips)


def test_timestamps_ignore_the_session_zone_and_integers_are_exact(spark):
    from faresight.functions.csv_text import parse_bigint, parse_timestamp

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            parse_timestamp(F.lit("2021-03-14 02:30:00")).cast("string").alias("t")
        ).first()
        assert row.t == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    texts = spark.createDataFrame([("1",), ("1.0",), ("",), ("9007199254740993",)], "s string")
    values = [r.v for r in texts.select(parse_bigint(F.col("s")).alias("v")).collect()]
    assert values == [1, 1, None, 9007199254740993]


def test_month_load_casts_numeric_undeclared_columns(spark, sf001):
    database = "yellow_cast_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # Made-up column appended to a real month: integer values with a gap.
    lines = read_table(spark, sf001, "yellow_csv_lines").where("file_name LIKE 'yellow_tripdata_2021-02%'")
    extended = lines.select(
        "file_name",
        "line_number",
        F.when(F.col("line_number") == 0, F.concat("line", F.lit(",zone_count")))
        .when(F.col("line_number") % 7 == 0, F.concat("line", F.lit(",")))
        .otherwise(F.concat("line", F.lit(","), (F.col("line_number") % 5).cast("string")))
        .alias("line"),
    )
    report = yl.load_month(extended, 2021, 2, f"{database}.yellow_taxi_data")
    table = spark.table(f"{database}.yellow_taxi_data")
    assert dict(table.dtypes)["zone_count"] == "bigint"
    expected = yl.typed_trips(yl.month_files(extended, 2021, 2))
    assert report.rows == expected.count()
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert not spark.catalog.tableExists(f"{database}.yellow_taxi_data__text")
