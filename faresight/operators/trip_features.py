"""Trip features for models: JVM-side expressions assembled into Spark ML vectors."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.missing import nan_to_null
from faresight.operators.relational import in_half_open, minutes_between


def duration_minutes() -> Column:
    """Trip duration in fractional minutes (negative when the drop-off is earlier)."""
    return minutes_between(F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))


def pickup_time_features() -> dict[str, Column]:
    """Hour, weekday and minute of day of the pickup, as doubles."""
    pickup = F.col("lpep_pickup_datetime")
    return {
        "hour": F.hour(pickup).cast("double"),
        "weekday": F.dayofweek(pickup).cast("double"),
        "minute_of_day": (F.hour(pickup) * 60 + F.minute(pickup)).cast("double"),
    }


def numeric(name: str) -> Column:
    """A numeric trip column as double, NaN and NULL read as 0 (with a separate presence flag)."""
    return F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(0.0))


def assemble(df: DataFrame, features: dict[str, Column], label: Column | None = None) -> DataFrame:
    """Add the feature columns (``f_<name>``), a ``features`` vector and ``label`` when given."""
    cols = [c.alias(f"f_{n}") for n, c in features.items()]
    if label is not None:
        cols.append(label.alias("label"))
    prepared = df.select("*", *cols)
    inputs = [f"f_{n}" for n in features]
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(prepared)


def split_by_pickup(df: DataFrame, train: tuple, test: tuple) -> tuple[DataFrame, DataFrame]:
    """Rows picked up in the ``train`` and ``test`` half-open periods."""
    pickup = F.col("lpep_pickup_datetime")
    return df.where(in_half_open(pickup, *train)), df.where(in_half_open(pickup, *test))
