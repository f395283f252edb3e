"""Monthly yellow trip CSV files: typed loads, quarantine, reconciliation and file reports.

The files arrive as a lines table ``yellow_csv_lines (file_name, line_number, line)``; the
same jobs run on files in storage through :func:`faresight.sources.text_lines.read_numbered_lines`.
Every file is read against its own header (see :mod:`faresight.operators.csv_typing`), with
quotes removed, missing markers read as NULL and declared columns typed strictly.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faresight.functions.missing import marker_to_null
from faresight.operators.csv_typing import (
    BAD_LINE,
    bind_declared,
    data_rows,
    file_headers,
    header_rows,
    infer_column_types,
    inferred_type,
    rows_to_keep,
    type_name_of,
    typed_columns,
    typed_rows,
    undeclared_columns,
)
from faresight.operators.relational import bounded_broadcast, exact_sum
from faresight.plans import trip_questions as tq
from faresight.schemas import MISSING_MARKER_WORDS, YELLOW_COLUMNS, yellow_type
from faresight.session import run_database
from faresight.sinks import append_table, quote_name, replace_table
from faresight.sources.jdbc import replace_jdbc_table
from faresight.sources.tables import read_table

DECLARED = {c: yellow_type(c) for c in YELLOW_COLUMNS}
DEFAULT_TABLE = "yellow_taxi_data"
DEFAULT_CHUNK_SIZE = 100_000


class BadInputError(ValueError):
    """A load parameter is out of range; raised before the target is touched."""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_csv_lines")


def file_month(file_name) -> F.Column:
    """``YYYY-MM`` stated by a file name ``yellow_tripdata_YYYY-MM...``."""
    return F.regexp_extract(file_name, r"yellow_tripdata_([0-9]{4}-[0-9]{2})", 1)


def month_files(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Lines of the files of one month (name prefix, pushed down to the scan)."""
    return lines.where(F.col("file_name").startswith(f"yellow_tripdata_{int(year):04d}-{int(month):02d}"))


def validate_load(year, month, chunk_size) -> None:
    """Reject a missing year, a month outside 1-12 or a chunk size below 1."""
    if year is None:
        raise BadInputError("year is required")
    if month is None or not 1 <= int(month) <= 12:
        raise BadInputError(f"month must be 1-12, got {month!r}")
    if chunk_size is None or int(chunk_size) < 1:
        raise BadInputError(f"chunk size must be at least 1, got {chunk_size!r}")


# ---------------------------------------------------------------- typed rows


def typed_trips(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed yellow rows: ``file_name, index``, the 18 declared columns, then undeclared ones.

    With ``strict`` any bad line fails the job; otherwise bad lines are left out.
    """
    return typed_rows(lines, DECLARED, strict=strict, keep_undeclared=True)


def clean_trips(lines: DataFrame, headers: DataFrame | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Typed declared columns of the lines that type cleanly; bad lines are skipped.

    ``bound`` has the lines as :func:`bind_declared` types them, if the caller has stored them.
    """
    if bound is None:
        bound = bind_declared(lines, DECLARED, headers=headers)
    return bound.where(~F.col("is_bad")).select("file_name", "line_number", "index", *YELLOW_COLUMNS)


# ---------------------------------------------------------------- load jobs


@dataclass
class LoadReport:
    table: str
    rows: int = 0
    failed_steps: list = field(default_factory=list)


def load_month(
    lines: DataFrame, year: int, month: int, table: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> LoadReport:
    """Replace ``table`` with one month of typed rows; all rows or nothing.

    Parameters are checked before the target is touched. The CSV text is parsed once: rows are
    written to a staging table (failing on any bad line) with undeclared columns kept as text,
    while the same job observes the row count and which type fits every undeclared value.
    When a column turns out numeric, the staged Parquet is cast (no second parse of the text);
    the result is then swapped in, so a failed load leaves the previous table. Files are cut at
    ``chunk_size`` rows. Returns the number of rows.
    """
    validate_load(year, month, chunk_size)
    month_lines = month_files(lines, year, month)
    headers = file_headers(month_lines)
    extra = undeclared_columns(month_lines, YELLOW_COLUMNS, headers)
    bound = bind_declared(month_lines, DECLARED, extra, headers)
    as_text = typed_columns(bound, DECLARED, {c: "string" for c in extra}, strict=True)
    observed = Observation("yellow_month_load")
    flags = [F.struct(*inferred_type(F.col(f"`{c}`"))).alias(f"_flags_{i}") for i, c in enumerate(extra)]
    staged_name = f"{table}__text"
    replace_table(as_text.observe(observed, F.count(F.lit(1)).alias("rows"), *flags), staged_name, chunk_size)
    metrics = observed.get
    types = {}
    for i, c in enumerate(extra):
        all_bigint, all_double = metrics[f"_flags_{i}"][0], metrics[f"_flags_{i}"][1]
        types[c] = "double" if all_bigint is None else "bigint" if all_bigint else "double" if all_double else "string"
    spark = lines.sparkSession
    staged = spark.table(staged_name)
    if any(t != "string" for t in types.values()):
        cast = staged.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in staged.columns])
        replace_table(cast, table, chunk_size)
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(staged_name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
        spark.sql(f"ALTER TABLE {quote_name(staged_name)} RENAME TO {quote_name(table)}")
    return LoadReport(table=table, rows=int(metrics["rows"]))


def load_month_jdbc(
    lines: DataFrame, year: int, month: int, target, table: str = DEFAULT_TABLE, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> LoadReport:
    """Replace a relational database table with one month of typed rows, inserted in batches.

    ``target`` is a :class:`faresight.sources.jdbc.JdbcTarget`; credentials come from the caller.
    The table name keeps its case; rows are inserted ``chunk_size`` at a time per partition.
    """
    validate_load(year, month, chunk_size)
    observed = Observation("yellow_month_jdbc_load")
    rows = typed_trips(month_files(lines, year, month), strict=True).observe(
        observed, F.count(F.lit(1)).alias("rows")
    )
    replace_jdbc_table(rows, target, table, batch_size=chunk_size)
    return LoadReport(table=table, rows=int(observed.get["rows"]))


def ingest_yellow_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2021,
    month: int = 1,
    table: str | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Replace a table with one month of typed yellow trips and return the table."""
    validate_load(year, month, chunk_size)
    target = table or f"{run_database(spark, 'ingest_yellow_month')}.{DEFAULT_TABLE}"
    load_month(_lines(spark, data_dir), year, month, target, chunk_size)
    return spark.table(target)


def append_months(lines: DataFrame, months, table: str) -> LoadReport:
    """Append typed months to ``table`` in order, matching columns by name, never de-duplicating.

    A month that fails typing appends nothing (its write job aborts) and is reported as failed;
    later months still append.
    """
    report = LoadReport(table=table)
    for year, month in months:
        validate_load(year, month, 1)
        try:
            rows = typed_trips(month_files(lines, year, month), strict=True)
            append_table(rows, table)
        except PySparkException as error:
            if BAD_LINE not in str(error):  # anything but a bad line is a fault of the run
                raise
            report.failed_steps.append(((year, month), str(error).splitlines()[0][:300]))
    report.rows = lines.sparkSession.table(table).count() if lines.sparkSession.catalog.tableExists(table) else 0
    return report


def append_yellow_month(
    spark: SparkSession,
    data_dir: str,
    months=((2021, 1), (2021, 2), (2021, 1)),
    table: str | None = None,
) -> DataFrame:
    """Append months of typed yellow trips to one table and return the table."""
    target = table or f"{run_database(spark, 'append_yellow_month')}.{DEFAULT_TABLE}"
    for step, reason in append_months(_lines(spark, data_dir), months, target).failed_steps:
        logging.getLogger(__name__).warning("month %s was not appended: %s", step, reason)
    return spark.table(target)


def split_good_and_bad(lines: DataFrame, good_table: str, quarantine_table: str) -> None:
    """Write lines that type cleanly to ``good_table`` and bad lines to ``quarantine_table``.

    Lines are bound and typed once and kept (memory, spilling to disk) for both writes and for finding
    the types of undeclared columns.
    """
    headers = file_headers(lines)
    extra = undeclared_columns(lines, YELLOW_COLUMNS, headers)
    bound = rows_to_keep(bind_declared(lines, DECLARED, extra, headers)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extra_types = infer_column_types(lines, extra, headers, bound)
        replace_table(typed_columns(bound, DECLARED, extra_types, strict=False), good_table)
        replace_table(_bad_of(bound), quarantine_table)
    finally:
        bound.unpersist()


def _bad_of(bound: DataFrame) -> DataFrame:
    return bound.where("is_bad").select("file_name", "line_number", "line", "bad_column")


def bad_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, line, bad_column`` of every data line that cannot be typed."""
    return _bad_of(bind_declared(lines, DECLARED))


def quarantine_bad_yellow_lines(
    spark: SparkSession, data_dir: str, good_table: str | None = None, quarantine_table: str | None = None
) -> DataFrame:
    """Load the good lines of all yellow files, quarantine the bad ones; return the quarantine."""
    database = None if good_table and quarantine_table else run_database(spark, "quarantine_bad_yellow_lines")
    good = good_table or f"{database}.yellow_trips"
    quarantine = quarantine_table or f"{database}.yellow_quarantine"
    split_good_and_bad(_lines(spark, data_dir), good, quarantine)
    return spark.table(quarantine)


# ---------------------------------------------------------------- reconciliation


def file_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file: data lines, loaded (clean) and rejected (bad) lines; header-only files included."""
    headers = file_headers(lines)
    files = headers.select("file_name")
    counts = (
        bind_declared(lines, DECLARED, headers=headers)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("data_lines"), F.count(F.when(F.col("is_bad"), 1)).alias("rejected"))
    )
    return files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("rejected", F.lit(0))).alias("loaded"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def yellow_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yellow file: data lines, loaded lines and rejected lines."""
    return file_reconciliation(_lines(spark, data_dir))


def rows_outside_month(lines: DataFrame) -> DataFrame:
    """Per file month: clean rows, those picked up outside the month, earliest and latest pickup."""
    headers = file_headers(lines)
    months = headers.select(file_month(F.col("file_name")).alias("file_month")).distinct()
    trips = clean_trips(lines, headers).select(file_month(F.col("file_name")).alias("file_month"), "tpep_pickup_datetime")
    start = F.to_timestamp_ntz(F.concat(F.col("file_month"), F.lit("-01 00:00:00")))
    end = start + F.expr("INTERVAL 1 MONTH")
    pickup = F.col("tpep_pickup_datetime")
    stats = trips.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pickup.isNull() | (pickup < start) | (pickup >= end), 1)).alias("outside"),
        F.min(pickup).alias("earliest"),
        F.max(pickup).alias("latest"),
    )
    return months.join(stats, "file_month", "left").select(
        "file_month",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("outside", F.lit(0)).alias("outside"),
        "earliest",
        "latest",
    )


def yellow_rows_outside_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month: clean rows, rows picked up outside the month, earliest and latest pickup."""
    return rows_outside_month(_lines(spark, data_dir))


def daily_trips_by_color(lines: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date for yellow (clean lines) and green trips side by side."""
    yellow = (
        clean_trips(lines)
        .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue"))
        .select(F.lit("yellow").alias("color"), "pickup_date", "trips", "revenue")
    )
    green_days = (
        green.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue"))
        .select(F.lit("green").alias("color"), "pickup_date", "trips", "revenue")
    )
    return yellow.unionByName(green_days)


def yellow_green_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date for yellow and green trips side by side."""
    return daily_trips_by_color(_lines(spark, data_dir), read_table(spark, data_dir, "green_trips"))


def yellow_answers(lines: DataFrame, zones: DataFrame, year: int, month: int, day=None, zone: str | None = None) -> DataFrame:
    """The four trip questions over the clean typed rows of one yellow month.

    Short trips are counted over the month itself; the revenue day defaults to the 15th; the
    tip question uses the same pickup zone as for green trips unless another is given.
    """
    validate_load(year, month, 1)
    start = dt.date(int(year), int(month), 1)
    end = dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
    trips = clean_trips(month_files(lines, year, month)).withColumnRenamed(
        "tpep_pickup_datetime", "lpep_pickup_datetime"
    )
    return tq.answer_row(
        trips,
        zones,
        period=(start, end),
        day=day or dt.date(start.year, start.month, 15),
        zone=zone or tq.TIP_PICKUP_ZONE,
    )


def yellow_trip_answers(spark: SparkSession, data_dir: str, year: int = 2021, month: int = 1, day=None, zone=None) -> DataFrame:
    """The four trip questions answered in one row for a typed yellow month."""
    return yellow_answers(_lines(spark, data_dir), read_table(spark, data_dir, "taxi_zones"), year, month, day, zone)


# ---------------------------------------------------------------- file reports


def row_index(lines: DataFrame) -> DataFrame:
    """Every data line with its 0-based position among its file's data lines."""
    return data_rows(lines).select("file_name", "index", "line")


def yellow_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow data line with its 0-based position in its file."""
    return row_index(_lines(spark, data_dir))


YELLOW_ROW_INDEX_SQL = """
SELECT file_name, line_number - 1 AS index, line FROM yellow_csv_lines WHERE line_number > 0
"""


def chunk_sizes(lines: DataFrame, n: int) -> DataFrame:
    """Rows in each consecutive chunk of ``n`` data lines of each file."""
    if n is None or int(n) < 1:
        raise BadInputError(f"chunk size must be at least 1, got {n!r}")
    return (
        data_rows(lines)
        .groupBy("file_name", F.floor(F.col("index") / F.lit(int(n))).cast("bigint").alias("chunk"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def yellow_chunk_sizes(spark: SparkSession, data_dir: str, n: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Data lines in each consecutive chunk of ``n`` lines of each yellow file."""
    return chunk_sizes(_lines(spark, data_dir), n)


YELLOW_CHUNK_SIZES_SQL = """
SELECT file_name, CAST(floor((line_number - 1) / 100000) AS BIGINT) AS chunk, COUNT(*) AS rows
FROM yellow_csv_lines WHERE line_number > 0 GROUP BY 1, 2
"""


def header_layouts(lines: DataFrame) -> DataFrame:
    """Each file's header compared with the declared column list."""
    declared = F.array(*[F.lit(c) for c in YELLOW_COLUMNS])
    header = F.col("header")
    return header_rows(lines).select(
        "file_name",
        header.alias("header_columns"),
        (header == declared).alias("same_order"),
        F.filter(header, lambda c: ~c.isin(YELLOW_COLUMNS)).alias("undeclared"),
        F.filter(declared, lambda c: ~F.array_contains(header, c)).alias("absent"),
    )


def yellow_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yellow file's header compared with the declared column list."""
    return header_layouts(_lines(spark, data_dir))


def _matching_fields(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header columns per file, and the fields of data lines whose width matches the header."""
    headers = file_headers(lines)
    columns = headers.select("file_name", F.posexplode("header").alias("position", "column_name"))
    widths = bounded_broadcast(headers.select("file_name", F.size("header").alias("width")))
    fields = (
        data_rows(lines)
        .join(widths, "file_name", "inner")
        .where(F.size("fields") == F.col("width"))
        .select("file_name", F.posexplode("fields").alias("position", "value"))
    )
    return columns, fields


def marker_counts(lines: DataFrame) -> DataFrame:
    """Per file and header column: empty fields and fields spelled as a missing marker."""
    columns, fields = _matching_fields(lines)
    counts = fields.groupBy("file_name", "position").agg(
        F.count(F.when(F.col("value") == "", 1)).alias("empty"),
        F.count(F.when(F.col("value").isin(MISSING_MARKER_WORDS), 1)).alias("marker"),
    )
    return columns.join(counts, ["file_name", "position"], "left").select(
        "file_name",
        "column_name",
        F.coalesce("empty", F.lit(0)).alias("empty"),
        F.coalesce("marker", F.lit(0)).alias("marker"),
    )


def missing_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and missing-marker fields per yellow file and column."""
    return marker_counts(_lines(spark, data_dir))


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and header column, the type a load without declared types would infer."""
    columns, fields = _matching_fields(lines)
    text = marker_to_null(F.col("value"))
    all_bigint, all_double = inferred_type(text)
    flags = fields.groupBy("file_name", "position").agg(all_bigint.alias("b"), all_double.alias("d"))
    return columns.join(flags, ["file_name", "position"], "left").select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        "column_name",
        type_name_of(F.col("b"), F.col("d")).alias("inferred_type"),
    )


def infer_yellow_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a load without declared types would infer, per yellow file and column."""
    return inferred_types(_lines(spark, data_dir))
