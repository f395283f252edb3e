"""faresight: taxi-trip loading, profiling and analytics on Apache Spark.

The package is organised by role:

* ``faresight.sources``   - reading Parquet tables, raw text/CSV files and folders
* ``faresight.functions`` - column expressions (missing markers, strict typing, CSV fields)
* ``faresight.operators`` - reusable DataFrame operators (joins, row index, profiling, sketches, models)
* ``faresight.plans``     - the analytical queries and load jobs, each a function of ``(spark, data_dir)``
* ``faresight.streaming`` - Structured Streaming jobs (incremental loads, running aggregates)
"""

__version__ = "0.1.0"
