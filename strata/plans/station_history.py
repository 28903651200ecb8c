"""History of station details over successive deliveries of the reference feed.

Only what a delivery changes is stored, in a folder of its own. Earlier folders are never
rewritten, and the periods in which details were valid follow from the order of the changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.expressions import epoch_seconds_to_ntz, safe_ratio
from strata.operators.dedup import latest_per_key
from strata.sources import schemas
from strata.sources.files import read_parquet, write_parquet

DETAILS = T.StructType([f for f in schemas.STATION_INFORMATION.fields if f.name != "station_id"])
CHANGES = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("details", DETAILS), T.StructField("delivered", T.StringType())]
)
FOLDER_TIME = "%Y-%m-%dT%H.%M.%S"


def read_changes(spark: SparkSession, history: str) -> DataFrame:
    """Every stored change: station, details from then on (NULL: no longer delivered) and time."""
    try:
        return read_parquet(spark, history, schema=CHANGES)
    except FileNotFoundError:
        return spark.createDataFrame([], CHANGES)


def record_delivery(stations: DataFrame, history: str, at: datetime) -> None:
    """Store what ``stations``, delivered ``at`` that time, change in the table at ``history``.

    ``stations`` has one row per station. Loading the latest delivery again, corrected or not, replaces
    its own changes. An older one is refused, since later changes were judged by it.
    """
    name = at.strftime(FOLDER_TIME)
    stored = read_changes(stations.sparkSession, history)
    if not stored.where(F.col("delivered") > name).isEmpty():
        raise ValueError(f"deliveries after {at} are loaded already")
    before = latest_per_key(stored.where(F.col("delivered") < name), ["station_id"], ["delivered"])
    now = stations.select("station_id", F.struct(*DETAILS.fieldNames()).alias("now"))
    changes = now.join(before.select("station_id", "details"), "station_id", "full").where(~F.col("now").eqNullSafe(F.col("details")))
    write_parquet(changes.select("station_id", F.col("now").alias("details")), f"{history}/delivered={name}")


def station_versions(changes: DataFrame) -> DataFrame:
    """Details of each station with the period [``valid_from``, ``valid_to``) in which they held."""
    order = Window.partitionBy("station_id").orderBy("valid_from")
    timed = changes.withColumn("valid_from", F.to_timestamp_ntz("delivered", F.lit("yyyy-MM-dd'T'HH.mm.ss")))
    return timed.withColumn("valid_to", F.lead("valid_from").over(order)).where("details is not null").select(
        "station_id", "valid_from", "valid_to", "details.*"
    )


def fill_by_version(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """Per version of a station, its reports in that period and how full it was on average.

    Each report is judged by the capacity valid at its time. The rate is NULL without reports or capacity.
    """
    key = ["station_id", "valid_from"]
    reported = reports.select("station_id", "num_bikes_available", epoch_seconds_to_ntz("last_reported").alias("at"))
    within = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    sums = reported.join(versions.select(*key, "valid_to"), "station_id").where(within).groupBy(*key).agg(
        F.count("*").alias("reports"), F.avg("num_bikes_available").alias("bikes")
    )
    rate = F.when(F.col("capacity") > 0, safe_ratio("bikes", "capacity"))
    return versions.join(sums, key, "left").select(
        *key, "valid_to", "name", "capacity", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"), rate.alias("mean_fill_rate")
    )
