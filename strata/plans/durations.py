"""How long will a taxi trip take? Boosted trees over distance, time and zones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import iso_weekday, micros_between
from strata.plans.trips import clean_trips
from strata.sources.files import read_table

TEST_START = "2025-05-01 00:00:00"
#: Trips with the overall mean that are added to each zone, so that rare zones stay near it.
ZONE_PRIOR = 20
FEATURES = ["trip_distance", "hour", "weekday", "pu_minutes", "do_minutes"]


def with_trip_features(trips: DataFrame) -> DataFrame:
    """``minutes`` of each trip and what is known of it when it begins, with its distance."""
    pickup = F.col("tpep_pickup_datetime")
    return trips.select(
        "tpep_pickup_datetime", "trip_distance", "pu_location_id", "do_location_id",
        F.hour(pickup).alias("hour"), iso_weekday(pickup).alias("weekday"),
        (micros_between(pickup, "tpep_dropoff_datetime") / 60e6).alias("minutes"),
    )


def duration_errors(trips: DataFrame, test_start: str = TEST_START, seed: int = 42) -> DataFrame:
    """Train on trips before ``test_start`` and report the error on those from then on, beside
    that of always predicting the training mean.

    Zones enter as their mean minutes in training; a zone unknown there counts as average.
    """
    rows = with_trip_features(trips)
    is_test = F.col("tpep_pickup_datetime") >= F.lit(test_start).cast("timestamp_ntz")
    train, test = rows.where(~is_test), rows.where(is_test)
    mean = train.agg(F.avg("minutes")).first()[0]
    if mean is None:
        raise ValueError(f"there are no trips before {test_start} to learn from")

    def described(part: DataFrame) -> DataFrame:
        for side in ("pu", "do"):
            zone = train.groupBy(f"{side}_location_id").agg(
                ((F.sum("minutes") + ZONE_PRIOR * mean) / (F.count(F.lit(1)) + ZONE_PRIOR)).alias(f"{side}_minutes")
            )
            # One row per zone goes to every task; dealt by zone, the trips of a busy one would share a task.
            part = part.join(F.broadcast(zone), f"{side}_location_id", "left").fillna(mean, [f"{side}_minutes"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(part)

    trees = GBTRegressor(labelCol="minutes", maxDepth=5, maxIter=20, stepSize=0.2, minInstancesPerNode=20, seed=seed)
    predicted = trees.fit(described(train)).transform(described(test))
    errors = predicted.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("minutes"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("minutes") - mean, 2))).alias("baseline_rmse"),
    )
    return train.agg(F.count(F.lit(1)).cast("bigint").alias("train_rows")).join(errors)


def run_trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_errors(clean_trips(read_table(spark, tables_dir, "trips")))
