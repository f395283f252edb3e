"""Queries and load jobs.

Each public job is a function ``job(spark, data_dir, **params)`` that reads the tables it needs
from ``data_dir`` (one ``<table>.parquet`` per table) and returns a DataFrame. The work itself
is done by a function of DataFrames beside it, so callers can run it on any source.
"""
