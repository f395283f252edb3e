"""Models over green trips: tips, durations, fare anomalies and zone demand clusters.

Training is Spark ML on the full training rows (distributed gradient-boosted trees, k-means);
evaluation is one aggregate over the test rows. Features are built with JVM-side expressions.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from faresight.functions.missing import nan_to_null
from faresight.operators.relational import bounded_broadcast
from faresight.operators.trip_features import (
    assemble,
    duration_minutes,
    numeric,
    pickup_time_features,
    split_by_pickup,
)
from faresight.sources.tables import read_table

TRAIN_PERIOD = ("2025-11-01", "2025-11-22")
TEST_PERIOD = ("2025-11-22", "2025-12-01")

#: Training rows that one task holds in memory, 0.3 to 0.4 kB each.
ROWS_PER_PART = 500_000

EVALUATION_SCHEMA = StructType(
    [
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("mae", DoubleType()),
        StructField("baseline_mae", DoubleType()),
    ]
)


def in_even_parts(rows: DataFrame, count: int, most: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` (``count`` of them) in parts of ``most`` rows or fewer; up to ``most`` rows stay as they are.

    Training keeps its rows in memory and reads a whole part in every task. The parts of a scan follow
    the files and their row groups, so they can hold any number of rows.
    """
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(slots, -(-count // most))) if count > most else rows


def _fit_and_evaluate(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train boosted trees. One row: rows used, MAE on test rows and MAE of the mean training label."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    trees = GBTRegressor(lossType="absolute", maxIter=20, stepSize=0.3, maxDepth=5, seed=7)
    scored = trees.fit(in_even_parts(train.select("features", "label"), stats["n"])).transform(test)
    errors = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(stats["mean"]) - F.col("label"))).alias("baseline"),
    ).first()
    return train.sparkSession.createDataFrame(
        [(stats["n"], errors["n"], errors["mae"], errors["baseline"])], EVALUATION_SCHEMA
    )


# ---------------------------------------------------------------- tip amount


def tip_rows(trips: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare and a known, non-negative tip; features and label."""
    tip = nan_to_null(F.col("tip_amount"))
    rows = trips.where(
        (F.col("payment_type") == 1) & (nan_to_null(F.col("fare_amount")) > 0) & (tip >= 0)
    )
    features = {
        "fare": numeric("fare_amount"),
        "distance": numeric("trip_distance"),
        "extra": numeric("extra"),
        "mta_tax": numeric("mta_tax"),
        "tolls": numeric("tolls_amount"),
        "improvement": numeric("improvement_surcharge"),
        "congestion": numeric("congestion_surcharge"),
        "cbd": numeric("cbd_congestion_fee"),
        "passengers": numeric("passenger_count"),
        "ratecode": numeric("RatecodeID"),
        "vendor": numeric("VendorID"),
        "trip_type": numeric("trip_type"),
        "pu": numeric("PULocationID"),
        "do": numeric("DOLocationID"),
        "minutes": F.coalesce(duration_minutes(), F.lit(0.0)),
        **pickup_time_features(),
    }
    return assemble(rows, features, tip)


def tip_model(trips: DataFrame) -> DataFrame:
    """Train the tip model on early-month rows; MAE on late-month rows and of the mean tip."""
    return _fit_and_evaluate(*split_by_pickup(tip_rows(trips), TRAIN_PERIOD, TEST_PERIOD))


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tip model on early-month card trips; MAE on late-month trips vs the mean tip."""
    return tip_model(read_table(spark, data_dir, "green_trips"))


# ---------------------------------------------------------------- trip duration


def duration_rows(trips: DataFrame) -> DataFrame:
    """Plausible trips with duration features and the duration in minutes as label."""
    dist = nan_to_null(F.col("trip_distance"))
    fare = nan_to_null(F.col("fare_amount"))
    minutes = duration_minutes()
    rows = trips.where((dist > 0) & (dist < 100) & (fare > 0) & (minutes > 0) & (minutes <= 300))
    features = {
        "distance": numeric("trip_distance"),
        "fare": numeric("fare_amount"),
        "extra": numeric("extra"),
        "tolls": numeric("tolls_amount"),
        "total": numeric("total_amount"),
        "ratecode": numeric("RatecodeID"),
        "pu": numeric("PULocationID"),
        "do": numeric("DOLocationID"),
        "vendor": numeric("VendorID"),
        **pickup_time_features(),
    }
    return assemble(rows, features, minutes)


def duration_model(trips: DataFrame) -> DataFrame:
    """Train the duration model on early-month rows; MAE on late-month rows and of the mean."""
    return _fit_and_evaluate(*split_by_pickup(duration_rows(trips), TRAIN_PERIOD, TEST_PERIOD))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model (minutes) on early-month trips; MAE on late-month trips."""
    return duration_model(read_table(spark, data_dir, "green_trips"))


# ---------------------------------------------------------------- fare anomalies


def fare_scores(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """How unusual each trip's fare is given its distance, duration and pickup zone.

    A linear model of fare on distance and duration is fit to plausible trips (positive fare,
    distance and duration under bounds); each trip's residual is compared with the residuals of
    its pickup zone by a robust z-score, ``|r - median| / (1.4826 MAD)`` with approximate
    per-zone quantiles (one small aggregate, broadcast back). Trips lacking a fare, distance or
    duration get no score.
    """
    minutes = duration_minutes()
    dist = nan_to_null(F.col("trip_distance"))
    fare = nan_to_null(F.col("fare_amount"))
    features = {"distance": F.coalesce(dist, F.lit(0.0)), "minutes": F.coalesce(minutes, F.lit(0.0))}
    scorable = fare.isNotNull() & dist.isNotNull() & minutes.isNotNull()
    rows = assemble(trips.withColumn("_scorable", scorable), features, fare)
    plausible = rows.where(
        F.col("_scorable") & (F.col("label") > 0) & (dist > 0) & (dist < 100) & (minutes > 0) & (minutes <= 300)
    )
    model = LinearRegression(maxIter=50, regParam=0.0, loss="huber").fit(plausible)
    scored = model.transform(rows).withColumn(
        "residual", F.when(F.col("_scorable"), F.col("label") - F.col("prediction"))
    )
    per_zone = scored.where(F.col("residual").isNotNull()).groupBy("PULocationID").agg(
        F.percentile_approx("residual", 0.5, 1000).alias("med")
    )
    spread = (
        scored.join(bounded_broadcast(per_zone), "PULocationID", "left")
        .groupBy("PULocationID", "med")
        .agg(F.percentile_approx(F.abs(F.col("residual") - F.col("med")), 0.5, 1000).alias("mad"))
    )
    z = F.abs(F.col("residual") - F.col("med")) / (F.lit(1.4826) * F.greatest(F.col("mad"), F.lit(0.01)))
    return (
        scored.join(bounded_broadcast(spread), "PULocationID", "left")
        .select(
            "VendorID",
            "lpep_pickup_datetime",
            "lpep_dropoff_datetime",
            "PULocationID",
            "DOLocationID",
            "trip_distance",
            "fare_amount",
            F.when(F.col("_scorable"), F.col("prediction")).alias("expected_fare"),
            "residual",
            z.alias("score"),
            (z > F.lit(threshold)).alias("flagged"),
        )
    )


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust fare anomaly score of every green trip given distance, duration and zone."""
    return fare_scores(read_table(spark, data_dir, "green_trips"))


# ---------------------------------------------------------------- demand clusters


def hourly_demand_shapes(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its pickups in each hour of day (24 values)."""
    per_hour = trips.groupBy("PULocationID", F.hour("lpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    shaped = per_hour.groupBy("PULocationID").agg(
        F.sum("n").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"),
    )
    shares = F.array(*[F.coalesce(F.col("by_hour")[h], F.lit(0)).cast("double") / F.col("trips") for h in range(24)])
    return shaped.select("PULocationID", "trips", shares.alias("shape"))


def demand_clusters(trips: DataFrame, k: int = 5, min_trips: int = 1) -> DataFrame:
    """Cluster pickup zones by the shape of their hourly demand (k-means on hourly shares)."""
    shapes = hourly_demand_shapes(trips).where(F.col("trips") >= min_trips)
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    model = KMeans(k=k, seed=11, maxIter=50).fit(vectors)
    peak = F.array_position(F.col("shape"), F.array_max("shape")) - 1
    return model.transform(vectors).select(
        "PULocationID",
        F.col("prediction").cast("int").alias("cluster"),
        "trips",
        peak.cast("int").alias("peak_hour"),
        F.col("shape").alias("hourly_share"),
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Pickup zones clustered by the shape of their hourly demand."""
    return demand_clusters(read_table(spark, data_dir, "green_trips"), k)
