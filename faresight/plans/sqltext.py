"""Small builders for the SQL that states what a query returns (its result SQL).

The result SQL runs in DuckDB over views of the same Parquet tables. NaN is detected through
its text form, which behaves the same in projections and filters.
"""

from __future__ import annotations


def nan_null(c: str) -> str:
    """SQL for ``c`` with NaN read as NULL."""
    return f"(CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END)"


def exact_sum(c: str) -> str:
    """SQL for the exact decimal sum of ``c`` (NaN and NULL ignored), as a double."""
    return f"CAST(SUM(CAST({nan_null(c)} AS DECIMAL(24,6))) AS DOUBLE)"


def decimal_sum(c: str) -> str:
    """SQL for the exact decimal sum of ``c``, kept as a decimal for further sums."""
    return f"SUM(CAST({nan_null(c)} AS DECIMAL(24,6)))"
