"""Load yellow CSV files as they land in a folder: each file's rows exactly once.

The landing folder is read as a text file stream (oldest files first, as many per micro-batch as
``BATCH_BYTES`` allows). Each micro-batch is processed by ``foreachBatch``:

1. lines are numbered within their files (:func:`faresight.sources.text_lines.number_lines_by_path`);
2. files whose name an earlier batch already loaded are skipped (a loaded-files log);
3. lines are bound to the 18 declared columns by header name and typed; undeclared columns
   are dropped; lines that fail typing or have the wrong field count go to the quarantine;
4. good rows, quarantined lines and the loaded-files entries are written to
   ``<output>/batch_id=<n>``, replacing only that batch's folder.

A restart replays at most the last uncommitted batch, which rewrites its own folders with the
same rows, so nothing is lost or counted twice. Earlier batches are never touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, DoubleType

from faresight.operators.csv_typing import bind_declared, file_headers
from faresight.schemas import YELLOW_COLUMNS, yellow_type
from faresight.sources.text_lines import number_lines_by_path
from faresight.streaming.file_source import BATCH_BYTES, NO_AGE_LIMIT

DECLARED = {c: yellow_type(c) for c in YELLOW_COLUMNS}

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "timestamp_ntz": TimestampNTZType(), "string": StringType()}

TARGET_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_number", LongType())]
    + [StructField(c, _SPARK_TYPES[yellow_type(c)]) for c in YELLOW_COLUMNS]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line", StringType()),
        StructField("bad_column", StringType()),
    ]
)


@dataclass(frozen=True)
class IngestPaths:
    landing: str
    target: str
    quarantine: str
    loaded_files: str
    checkpoint: str

    @staticmethod
    def under(folder: str, landing: str | None = None) -> "IngestPaths":
        return IngestPaths(
            landing=landing or f"{folder}/landing",
            target=f"{folder}/yellow_trips",
            quarantine=f"{folder}/yellow_quarantine",
            loaded_files=f"{folder}/loaded_files",
            checkpoint=f"{folder}/checkpoint",
        )


@dataclass
class IngestProgress:
    batches: list = field(default_factory=list)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _process_batch(paths: IngestPaths, progress: IngestProgress):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Of files with one name that land together, the first path counts.
        paths_of = batch.groupBy("file_name").agg(F.min("file_path").alias("file_path"))
        lines = number_lines_by_path(batch).join(paths_of, ["file_name", "file_path"], "left_semi").drop("file_path")
        if _exists(spark, paths.loaded_files):
            earlier = spark.read.parquet(paths.loaded_files).where(F.col("batch_id") < batch_id).select("file_name")
            lines = lines.join(earlier, "file_name", "left_anti")
        headers = file_headers(lines)
        bound = bind_declared(lines, DECLARED, headers=headers).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = bound.where(~F.col("is_bad")).select("file_name", "line_number", *YELLOW_COLUMNS)
            bad = bound.where("is_bad").select("file_name", "line_number", "line", "bad_column")
            per_file = bound.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("data_lines"), F.count(F.when(~F.col("is_bad"), 1)).alias("loaded")
            )
            files = headers.select("file_name").join(per_file, "file_name", "left").select(
                "file_name",
                F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                F.coalesce("loaded", F.lit(0)).alias("loaded"),
            )
            good.write.mode("overwrite").parquet(f"{paths.target}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
            files.write.mode("overwrite").parquet(f"{paths.loaded_files}/batch_id={batch_id}")
            totals = spark.read.parquet(f"{paths.loaded_files}/batch_id={batch_id}").agg(
                F.count(F.lit(1)).alias("files"), F.sum("data_lines").alias("lines"), F.sum("loaded").alias("rows")
            ).first()
            progress.batches.append(
                {
                    "batch_id": batch_id,
                    "files": totals["files"],
                    "rows_loaded": totals["rows"] or 0,
                    "rejected": (totals["lines"] or 0) - (totals["rows"] or 0),
                }
            )
        finally:
            bound.unpersist()

    return process


def ingest_landed(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> IngestProgress:
    """Load every file that has landed and was not loaded before, then stop.

    A micro-batch takes up to ``max_files_per_trigger`` files if that is given, else files by their size.
    """
    progress = IngestProgress()
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (
        spark.readStream.format("text")
        .option(*limit)
        .option("maxFileAge", NO_AGE_LIMIT)
        .load(paths.landing)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
    )
    query = (
        stream.writeStream.foreachBatch(_process_batch(paths, progress))
        .option("checkpointLocation", paths.checkpoint)
        .queryName("yellow_incremental_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return progress


def loaded_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The target table: every good line of every loaded file."""
    if not _exists(spark, paths.target):
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.parquet(paths.target).select(*TARGET_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantine table: lines that failed typing, with the first bad column."""
    if not _exists(spark, paths.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(paths.quarantine).select(*QUARANTINE_SCHEMA.fieldNames())
