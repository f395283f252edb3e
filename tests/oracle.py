"""Compare a Spark result with DuckDB running the query's result SQL on the same tables."""

import datetime as dt
import math

import duckdb

from faresight.schemas import TRIP_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TRIP_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(x) for x in r) for r in rows]
    if ordered:
        return out
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = normalize([tuple(r) for r in spark_df.collect()], ordered)
    expected = normalize(con.sql(sql).fetchall(), ordered)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"differs; expected but missing: {missing}; unexpected: {extra}")
