"""Relational building blocks that carry a rule beyond a bare Spark call.

* half-open time ranges with date literals read as midnight,
* exact money sums that do not depend on partitioning,
* lookup joins that broadcast the lookup only after checking its size,
* SQL ``DESC`` ordering, which puts NULLs first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.missing import nan_to_null
from faresight.session import shared_dir

# Lookups up to this many rows are broadcast to every task; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 2_000_000

# Money and distance sums are taken on decimals of this scale: exact, so the result is the
# same for every partitioning and order of the rows.
SUM_SCALE = 6
_SUM_TYPE = DecimalType(24, SUM_SCALE)


def ts_literal(value) -> Column:
    """A zone-less timestamp literal; a date (or ``YYYY-MM-DD`` text) means its midnight."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def in_half_open(c: Column, lo, hi) -> Column:
    """``lo <= c < hi``; NULL never qualifies. Not ``between``, which includes ``hi``."""
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def exact_sum_decimal(c: Column) -> Column:
    """Sum as a decimal (NaN and NULL ignored); NULL when no value is present.

    Keep the decimal when the sum is summed again (pre-aggregation), then call
    :func:`to_double` once at the end.
    """
    return F.sum(nan_to_null(c).cast(_SUM_TYPE))


def to_double(c: Column) -> Column:
    """Cast a (decimal) sum back to double."""
    return c.cast("double")


def exact_sum(c: Column) -> Column:
    """Partition-independent sum of a double column, NaN and NULL ignored, as a double."""
    return exact_sum_decimal(c).cast("double")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``df``. Beyond the bound the DataFrame is
    returned unmarked and Spark plans a shuffle join (with adaptive skew handling) instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute a small derived table once, check its size and mark it for broadcast.

    The table is checkpointed to reliable storage (``spark.checkpoint.dir``), so the size check
    and the broadcast read the stored rows instead of recomputing them from a large input.
    """
    shared_dir(df.sparkSession)
    return bounded_broadcast(df.checkpoint(eager=True), max_rows)


def desc_nulls_first(c: str | Column) -> Column:
    """SQL ``DESC`` ordering: largest first, NULL before everything."""
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_first()


def asc_nulls_last(c: str | Column) -> Column:
    """SQL ``ASC`` ordering: smallest first, NULL after everything."""
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a zone-less timestamp, computed without any time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


_EPOCH = "1970-01-01 00:00:00"


def ntz_to_instant(ts: Column) -> Column:
    """The instant whose UTC reading equals a zone-less timestamp (for watermarks and windows).

    Independent of the session time zone and order-preserving, so it can carry event time.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH).cast("timestamp_ntz"))


def month_text(ts: Column) -> Column:
    """``YYYY-MM`` text of a timestamp; NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
