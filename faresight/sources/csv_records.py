"""CSV files whose quoted fields may hold line breaks, split into records by many tasks at once.

A line break belongs to a field if an odd number of quotes comes before it. Only lines with an odd number of
quotes open or close such a field, and there are few of them: numbered in file order, each odd one opens
a record of several lines and the next one closes it. All other lines are records of their own, so
they need not be looked at together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.session import run_dir
from faresight.sources.text_lines import number_lines_by_path

#: Lines numbered on in one go.
CHUNK_LINES = 100_000


def whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines ``(file_path, file_name, line_number, line)``, parted at line feeds only.

    A carriage return stays in its line, as it may be part of a field.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return number_lines_by_path(
        raw.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
    )


def join_records(lines: DataFrame) -> DataFrame:
    """``(file_path, file_name, first_line, record)`` from numbered lines, fields with line breaks intact.

    Quotes must only stand around fields or, doubled, inside quoted ones. A quote that is never closed
    fails the job, as it would swallow the rest of its file. Blank records are left out, and so is
    the carriage return at the end of a record.
    """
    odd = lines.where((F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))) % 2 == 1)
    order = Window.partitionBy("file_path").orderBy("line_number")  # only the few odd lines
    turns = odd.select("file_path", "line_number", F.row_number().over(order).alias("turn"), F.lead("line_number").over(order).alias("end"))
    opened = turns.where("turn % 2 = 1")
    end = F.when(F.col("end").isNull(), F.raise_error(F.concat(F.lit("unclosed quote in "), "file_path"))).otherwise(F.col("end"))
    inside = opened.select("file_path", F.col("line_number").alias("first_line"), F.explode(F.sequence("line_number", end)).alias("line_number"))
    placed = lines.join(inside, ["file_path", "line_number"], "left")
    alone = placed.where("first_line IS NULL").select("file_path", "file_name", F.col("line_number").alias("first_line"), F.col("line").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("line_number", "line")))
    joined = placed.where("first_line IS NOT NULL").groupBy("file_path", "file_name", "first_line").agg(parts.alias("parts"))
    joined = joined.select("file_path", "file_name", "first_line", F.array_join("parts.line", "\n").alias("record"))
    records = alone.unionAll(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    return records.where("record <> ''")


def number_records(records: DataFrame) -> DataFrame:
    """``(file_name, line_number, line)``: the records of each file, counted from 0, as CSV lines.

    Records are counted by chunks of lines, so that no task has to number a whole file.
    """
    spark = records.sparkSession
    path = run_dir(spark, "csv_records")
    records.withColumn("chunk", F.expr(f"first_line div {CHUNK_LINES}")).write.parquet(path)
    stored = spark.read.parquet(path)
    chunks = stored.groupBy("file_path", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("file_path", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("file_path", "chunk").orderBy("first_line")
    number = F.col("offset") + F.row_number().over(own) - 1
    return stored.join(offsets, ["file_path", "chunk"]).select("file_name", number.alias("line_number"), F.col("record").alias("line"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Numbered records of the CSV files at ``path``, for :mod:`faresight.operators.csv_typing`."""
    return number_records(join_records(whole_lines(spark, path)))
