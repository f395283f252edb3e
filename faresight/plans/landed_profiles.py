"""A column profile of all yellow trips landed so far, kept up to date file by file.

Each landed file adds counts and two mergeable sketches for every column: one of its distinct values, one of
the order of its numbers. The profile after a file is the one before it merged with what the file adds. The
merged sketches are stored, so the next update reads only new files and the last profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators.csv_typing import bind_declared, file_headers
from faresight.plans.yellow_loads import DECLARED
from faresight.session import run_dir
from faresight.sources.tables import read_table

#: Sketch sizes: distinct values are off by 0.8 % as a rule, the rank of the median by 0.2 %.
DISTINCT_BITS = 14
RANK_SIZE = 2000

STATE_SCHEMA = (
    "delivery_id long, file_name string, landing long, column_name string, rows long, filled long, distinct binary, ranks binary"
)


def _numbers(column: str) -> Column:
    """A column as a double, with one zero; NULL for text and times, which have no median."""
    kind = DECLARED[column]
    return F.col(column).cast("double") + F.lit(0.0) if kind in ("bigint", "double") else F.lit(None).cast("double")


def _value(column: str) -> Column:
    return _numbers(column) if DECLARED[column] == "double" else F.col(column)


def file_profiles(lines: DataFrame) -> DataFrame:
    """``(file_name, column_name, rows, filled, distinct, ranks)`` of every file's well-formed lines."""
    headers = file_headers(lines)
    good = bind_declared(lines, DECLARED, headers=headers).where("NOT is_bad").select("file_name", *DECLARED)
    sketches = []
    for i, c in enumerate(DECLARED):
        known = F.when(F.col(c).isNotNull(), F.xxhash64(_value(c)))
        sketches += [
            F.count(c).alias(f"filled_{i}"),
            F.hll_sketch_agg(known, F.lit(DISTINCT_BITS)).alias(f"distinct_{i}"),
            F.kll_sketch_agg_double(_numbers(c), F.lit(RANK_SIZE)).alias(f"ranks_{i}"),
        ]
    # Header-only files have a profile too, and files whose lines are all bad: a row without values stands for them.
    counted = good.withColumn("_n", F.lit(1)).unionByName(headers.select("file_name"), allowMissingColumns=True)
    found = counted.groupBy("file_name").agg(F.count("_n").alias("rows"), *sketches)
    columns = [
        F.struct(F.lit(c).alias("column_name"), "rows", F.col(f"filled_{i}").alias("filled"), F.col(f"distinct_{i}").alias("distinct"), F.col(f"ranks_{i}").alias("ranks"))
        for i, c in enumerate(DECLARED)
    ]
    return found.select("file_name", F.inline(F.array(*columns)))


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the updates written to their end, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/update=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(str(m.getPath().getParent()) for m in marks)


def _stored(spark: SparkSession, paths: list[str]) -> DataFrame:
    tables = [spark.read.schema(STATE_SCHEMA).parquet(p) for p in paths]
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], STATE_SCHEMA)


def update_profiles(deliveries: DataFrame, lines: DataFrame, folder: str) -> int:
    """Add the files that landed since the last update to the profiles in ``folder``; return their number.

    Landings are taken in order of ``landed_at`` and ``delivery_id``. A file name that landed before, or that
    has no lines, adds nothing. An update that was cut short is written anew by the next one.
    """
    spark = deliveries.sparkSession
    paths = _complete(spark, folder)
    known = _stored(spark, paths).select("file_name").distinct()
    first = deliveries.groupBy("file_name").agg(F.min(F.struct("landed_at", "delivery_id")).alias("landed"))
    new = first.join(known, "file_name", "left_anti")
    new = new.join(lines.where("line_number = 0").select("file_name"), "file_name", "left_semi")
    fresh = [r.file_name for r in new.select("file_name").collect()]  # names of the files that just landed
    if not fresh:
        return 0
    last = _stored(spark, paths[-1:])
    start = last.agg(F.max("landing")).first()[0] or 0
    last = last.where(F.col("landing") == start)
    order = Window.orderBy("landed.landed_at", "landed.delivery_id")  # one row a new file
    placed = new.select("landed.delivery_id", "file_name", (F.row_number().over(order) + start).alias("landing"))
    added = file_profiles(lines.where(F.col("file_name").isin(fresh))).join(F.broadcast(placed), "file_name")
    so_far = Window.partitionBy("column_name").orderBy("landing")
    merged = last.unionByName(added).select(
        "delivery_id", "file_name", "landing", "column_name",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("filled").over(so_far).alias("filled"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
        F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"),
    )
    merged.where(F.col("landing") > start).write.mode("overwrite").parquet(f"{folder}/update={len(paths):08d}")
    return len(fresh)


def landed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile after each landed file: one row per file and column, over all rows up to it."""
    median = F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))
    numeric = [c for c, t in DECLARED.items() if t in ("bigint", "double")]
    return _stored(spark, _complete(spark, folder)).select(
        "delivery_id", "file_name", "column_name", "rows", "filled",
        F.hll_sketch_estimate("distinct").alias("distinct_values"),
        F.when((F.col("filled") > 0) & F.col("column_name").isin(numeric), median).alias("median"),
    )


def profile_landed_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the profiles in ``folder`` up to date with all landed yellow files and return them."""
    target = folder or run_dir(spark, "landed_profiles")
    update_profiles(read_table(spark, data_dir, "yellow_deliveries"), read_table(spark, data_dir, "yellow_csv_lines"), target)
    return landed_profiles(spark, target)
