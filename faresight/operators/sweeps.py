"""Running totals over time that no single task has to walk through from start to end.

Changes at the same moment are added up first. Each clock hour is then summed by itself; the totals of
earlier hours, one row for each, are carried into it. A busy day is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.operators.relational import hour_start


def running_total(changes: DataFrame, *keys: str) -> DataFrame:
    """``(keys, at, total)``: the sum of ``change`` up to and including each moment ``at``.

    ``changes`` has the columns ``at`` (timestamp without zone, not NULL) and ``change``. With ``keys``
    each key has a total of its own; NULL is a key.
    """
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).withColumn("hour", hour_start(F.col("at")))
    hours = moments.groupBy(*keys, "hour").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    carried = hours.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("hour").alias("_hour"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    same = F.col("hour") == F.col("_hour")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "hour").orderBy("at")
    total = F.col("carried") + F.sum("change").over(within)
    return moments.join(carried, same).select(*keys, "at", total.alias("total"))
