"""A folder of files as a table ``(path, content, modified_at)``.

:func:`read_folder` lists a folder on storage with Spark's ``binaryFile`` source. That source
skips subfolders' own entries, empty files and names starting with ``.`` or ``_``, so such files
only appear when a listing is supplied as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Files under ``folder`` with their path relative to it, bytes and modification time."""
    base = folder.rstrip("/")
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(base)
    relative = F.regexp_extract(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1].lstrip("/")) + r"/(.*)$", 1)
    return df.select(
        relative.alias("path"),
        F.col("content"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
