"""Typing CSV text by header name.

Input is a *lines* DataFrame ``(file_name, line_number, line)``: every text line of every CSV
file with its 0-based position, line 0 being the header. It is what
:func:`faresight.sources.text_lines.read_numbered_lines` returns for files on storage, and what
a table of landed lines already holds.

Each file is read against its own header, so values bind to columns by name and never by
position. Headers are small (one row per file): they are split once, turned into per-column
positions and broadcast (after a size check) to the data lines, which are never shuffled.

A data line is *bad* when its field count differs from its header's, or when a declared
column holds a non-missing value that does not have the declared type. ``bad_column`` names
the first such declared column in header order (NULL for a wrong field count).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.csv_text import csv_fields, fits_decimal, fits_plain_bigint, parse_as
from faresight.functions.missing import marker_to_null
from faresight.operators.relational import bounded_broadcast
from faresight.session import shared_dir

# Upper bound on files whose headers are broadcast to the line scan; beyond it, a shuffle join.
HEADER_BROADCAST_MAX_FILES = 500_000


def header_rows(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``header``, its column names with quotes removed."""
    return lines.where(F.col("line_number") == 0).select(
        "file_name", csv_fields(F.col("line")).alias("header")
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header, computed once and stored (checkpoint) for reuse by later steps."""
    shared_dir(lines.sparkSession)
    return header_rows(lines).checkpoint(eager=True)


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread lines over all task slots when the scan yields fewer partitions than slots.

    Parsing and typing text is CPU-bound; a small input stored as one Parquet row group would
    otherwise run in one task. Large inputs already scan as many partitions and are not
    shuffled.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < slots:
        return lines.repartition(slots)
    return lines


def data_rows(lines: DataFrame) -> DataFrame:
    """Every line after the header, with its fields (quotes removed) and 0-based ``index``."""
    return spread_for_parsing(lines.where(F.col("line_number") > 0)).select(
        "file_name",
        "line_number",
        (F.col("line_number") - 1).alias("index"),
        "line",
        csv_fields(F.col("line")).alias("fields"),
    )


def _pos(column: str) -> str:
    return f"_pos_{column}"


def _ref(name: str) -> Column:
    """A column reference by exact name (header names may hold dots, spaces or backquotes)."""
    return F.col("`" + name.replace("`", "``") + "`")


def _position(column: str) -> Column:
    """1-based place of ``column`` in ``header``: the same spelling first, else one that differs in case; 0 if absent."""
    exact = F.array_position("header", F.lit(column))
    folded = F.array_position(F.transform("header", F.lower), F.lower(F.lit(column)))
    return F.when(exact > 0, exact).otherwise(folded).cast("int")


def with_header(lines: DataFrame, columns: list[str], headers: DataFrame | None = None) -> DataFrame:
    """Data rows joined with their file's header and the header position of each column.

    Adds ``header``, ``width_ok`` (field count equals header width) and, per requested column,
    a 1-based position (0 when the header lacks it). ``headers`` (from :func:`file_headers`)
    can be passed in when several steps of a job bind the same lines.
    """
    stored = headers if headers is not None else file_headers(lines)
    positions = stored.select(
        "file_name",
        "header",
        *[_position(c).alias(_pos(c)) for c in columns],
    )
    data = data_rows(lines)
    joined = data.join(bounded_broadcast(positions, HEADER_BROADCAST_MAX_FILES), "file_name", "inner")
    return joined.withColumn("width_ok", F.size("fields") == F.size("header"))


def with_chunk_number(rows: DataFrame, n: int, index_column: str = "index") -> DataFrame:
    """Add ``chunk``: consecutive chunks of ``n`` rows of a file (``index div n``).

    Loads need no chunking to bound memory (partitions do that); the number keeps the
    grouping of a chunked load available, e.g. to check or replay chunks.
    """
    if n < 1:
        raise ValueError("chunk size must be at least 1")
    return rows.withColumn("chunk", F.floor(F.col(index_column) / F.lit(int(n))).cast("bigint"))


def field_text(column: str) -> Column:
    """Text of ``column`` in a row of :func:`with_header`, missing markers read as NULL."""
    return marker_to_null(F.get(F.col("fields"), _ref(_pos(column)) - 1))


def bind_declared(
    lines: DataFrame, declared: Mapping[str, str], extra: list[str] | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """Bind every data line's fields to the declared columns by header name and type them.

    Returns ``file_name, line_number, index, line, header, fields, width_ok, is_bad,
    bad_column``, one typed column per declared column (NULL when missing, absent from the
    header or untypable) and, for each ``extra`` (undeclared) column, its text with missing
    markers read as NULL. Undeclared columns are never checked.

    The work is staged in separate projections (field text, typed value, first failing
    position) so that each regular expression runs once per field.
    """
    columns = list(declared)
    extra = [c for c in (extra or []) if c not in declared]
    rows = with_header(lines, columns + extra, headers)
    base = ["file_name", "line_number", "index", "line", "header", "fields", "width_ok"]
    positions = [_ref(_pos(c)) for c in columns]
    texts = rows.select(
        *base, *positions, *[F.when(F.col("width_ok"), field_text(c)).alias(_text(c)) for c in columns + extra]
    )
    typed = texts.select(
        *base,
        *positions,
        *[_ref(_text(c)) for c in columns + extra],
        *[parse_as(_ref(_text(c)), t).alias(_value(c)) for c, t in declared.items()],
    )
    failing = [F.when(_ref(_text(c)).isNotNull() & _ref(_value(c)).isNull(), _ref(_pos(c))) for c in columns]
    if not failing:
        first_bad = F.lit(None).cast("int")
    else:
        first_bad = F.least(*failing) if len(failing) > 1 else failing[0]
    flagged = typed.select(
        *base,
        *[_ref(_value(c)) for c in columns],
        *[_ref(_text(c)) for c in extra],
        first_bad.alias("_first_bad"),
    )
    return flagged.select(
        "file_name",
        "line_number",
        "index",
        "line",
        "header",
        "fields",
        "width_ok",
        (~F.col("width_ok") | F.col("_first_bad").isNotNull()).alias("is_bad"),
        F.when(F.col("width_ok"), F.get(F.col("header"), F.col("_first_bad") - 1)).alias("bad_column"),
        *[_ref(_value(c)).alias(c) for c in columns],
        *[_ref(_text(c)).alias(c) for c in extra],
    )


def rows_to_keep(bound: DataFrame) -> DataFrame:
    """Rows of :func:`bind_declared` without what only typing needs, for storing them (``persist``).

    The header and the split fields are dropped, and only bad lines keep their text.
    """
    return bound.withColumn("line", F.when(F.col("is_bad"), F.col("line"))).drop("header", "fields", "width_ok")


def _text(column: str) -> str:
    return f"_text_{column}"


def _value(column: str) -> str:
    return f"_value_{column}"


def undeclared_columns(lines: DataFrame, declared: list[str], headers: DataFrame | None = None) -> list[str]:
    """Names in the files' headers that are not declared, in order of first appearance.

    Names that differ only in case are one column, as in Spark's tables, under the spelling that
    appears first. Reads only header lines (one per file), so the list is small metadata.
    """
    names = (
        (headers if headers is not None else header_rows(lines))
        .select(F.posexplode("header").alias("pos", "name"))
        .where(~F.lower("name").isin([c.lower() for c in declared]))
        .groupBy(F.lower("name"))
        .agg(F.min(F.struct("pos", "name")).alias("first"))
        .select("first.*")
        .orderBy("pos", "name")
        .collect()
    )
    return [r["name"] for r in names]


def inferred_type(text: Column) -> tuple[Column, Column]:
    """Aggregates deciding an inferred type from the non-missing texts of one column.

    Returns ``(all_bigint, all_double)``; with neither, the type is string; with no value at
    all both are NULL and the type is double.
    """
    present = text.isNotNull()
    all_bigint = F.bool_and(F.when(present, fits_plain_bigint(text)))
    all_double = F.bool_and(F.when(present, fits_decimal(text)))
    return all_bigint, all_double


#: How the error of a strict load begins.
BAD_LINE = "untypable CSV line"


def _error() -> Column:
    """What is wrong with a row of :func:`bind_declared`; NULL for a good one."""
    message = F.concat(
        F.lit(f"{BAD_LINE} "), F.col("file_name"), F.lit(":"), F.col("line_number").cast("string"),
        F.lit(" column "), F.coalesce(F.col("bad_column"), F.lit("<field count>")),
    )
    return F.when(F.col("is_bad"), message)


def infer_column_types(
    lines: DataFrame, columns: list[str], headers: DataFrame | None = None, bound: DataFrame | None = None
) -> dict[str, str]:
    """Type of each named column over all files: bigint, double or string (double when empty).

    One aggregate over the lines whose width matches their header; it only splits lines and
    tests the named columns' texts, so it is much lighter than typing the declared columns.
    If the caller has stored the rows of :func:`bind_declared` with these columns, ``bound`` has their
    texts, and the lines are not read again.
    """
    if not columns:
        return {}
    if bound is None:
        rows, text = with_header(lines, columns, headers).where("width_ok"), field_text
    else:
        rows, text = bound, _ref
    flags = rows.agg(*[F.struct(*inferred_type(text(c))).alias(f"_flags_{i}") for i, c in enumerate(columns)]).first()
    types = {}
    for i, c in enumerate(columns):
        all_bigint, all_double = flags[f"_flags_{i}"][0], flags[f"_flags_{i}"][1]
        types[c] = "double" if all_bigint is None else "bigint" if all_bigint else "double" if all_double else "string"
    return types


def typed_rows(
    lines: DataFrame, declared: Mapping[str, str], strict: bool = True, keep_undeclared: bool = True
) -> DataFrame:
    """Typed rows ``file_name, index``, the declared columns, then undeclared ones.

    Undeclared columns (when kept) are typed bigint, double or string, whichever fits all their
    non-missing values (:func:`infer_column_types`). With ``strict`` any bad line fails the job;
    otherwise bad lines are left out.
    """
    headers = file_headers(lines)
    extra = undeclared_columns(lines, list(declared), headers) if keep_undeclared else []
    extra_types = infer_column_types(lines, extra, headers)
    bound = bind_declared(lines, declared, extra, headers)
    return typed_columns(bound, declared, extra_types, strict)


def typed_columns(bound: DataFrame, declared: Mapping[str, str], extra_types: Mapping[str, str], strict: bool) -> DataFrame:
    """Final typed columns of :func:`bind_declared` output; bad lines fail the job or are left out.

    A strict read checks in every column, so that it fails whichever columns a query selects. The
    check is not a filter: that would be pushed below the typing projections with every column's
    parsing inlined into its condition.
    """
    columns = {"file_name": F.col("file_name"), "index": F.col("index")}
    columns |= {c: _ref(c) for c in declared} | {c: _ref(c).try_cast(t) for c, t in extra_types.items()}
    if not strict:
        return bound.where(~F.col("is_bad")).select(*[value.alias(c) for c, value in columns.items()])
    bad = F.col("_error").isNotNull()
    return bound.withColumn("_error", _error()).select(
        *[F.when(bad, F.raise_error(F.col("_error"))).otherwise(value).alias(c) for c, value in columns.items()]
    )


def checked_count(rows: DataFrame) -> int:
    """Number of rows of a strict read; a bad line fails it.

    A bare ``count()`` selects no column, so Spark parses none and notices no bad line.
    """
    return rows.agg(F.count("index")).first()[0]


def type_name_of(all_bigint: Column, all_double: Column) -> Column:
    """Inferred type name from the two aggregate flags of :func:`inferred_type`."""
    return (
        F.when(all_bigint.isNull(), F.lit("double"))
        .when(all_bigint, F.lit("bigint"))
        .when(all_double, F.lit("double"))
        .otherwise(F.lit("string"))
    )
