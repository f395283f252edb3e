"""Load jobs, profiles, repeated rows, partitioned writes and the database export."""

import math

import pyarrow.parquet as pq
import pytest

from faresight.operators.profiling import column_profile
from faresight.sources.tables import read_table


def _arrow_rows(path):
    return pq.read_table(path).to_pylist()


def _clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def test_column_profile_counts_nan_as_null(spark):
    # Made-up rows: a NaN, a NULL and a repeat.
    df = spark.createDataFrame([(1, float("nan"), "a"), (None, 2.0, None), (1, float("nan"), "a")], "k bigint, x double, s string")
    rows = [tuple(r) for r in column_profile(df).collect()]
    assert rows == [(0, "k", 2, "bigint"), (1, "x", 1, "double"), (2, "s", 2, "string")]
