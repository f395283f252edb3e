"""Session helpers: shared work folders and per-run catalog databases.

Jobs that write tables need a location every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session and only set here when
nothing set it before (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "faresight"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for work tables, checkpoints and stream state.

    Order of preference: ``spark.checkpoint.dir`` from the session configuration, the
    SparkContext's checkpoint folder, and finally a folder under the SQL warehouse, which is
    then also registered as the checkpoint folder so that ``DataFrame.checkpoint()`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def run_database(spark: SparkSession, job: str) -> str:
    """Create a catalog database for one run of ``job``, stored under the shared folder.

    Jobs that replace or append named tables write them into such a database, so that runs
    never collide and every table lives on storage that all executors share.
    """
    location = run_dir(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
