"""Hours in which a taxi zone had far more trips than usual."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup
from strata.plans.trips import CLEAN_TRIPS_SQL, clean_trips
from strata.sources.files import read_table

WEEK_HOURS = 7 * 24
MIN_TRIPS, DEVIATIONS = 5, 3
PAST_FROM, JUDGED_FROM = datetime(2024, 7, 1), datetime(2025, 5, 1)


def trip_surges(
    trips: DataFrame, zones: DataFrame, past_from: datetime, judged_from: datetime, min_trips: int = MIN_TRIPS, deviations: float = DEVIATIONS
) -> DataFrame:
    """Hours from ``judged_from`` on with at least ``min_trips`` pickups in a zone, and over ``deviations``
    standard deviations more than usual there.

    What is usual comes from the hours between ``past_from`` and ``judged_from`` at the same time of the
    week. Hours without trips count, though no row is made for them: the calendar tells how many
    there are. A zone without past trips usually has none.
    """
    past_hours = int((judged_from - past_from).total_seconds()) // 3600
    start = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    demand = trips.where(F.col("tpep_pickup_datetime") >= F.lit(past_from).cast("timestamp_ntz")).groupBy(
        "pu_location_id", start.alias("hour_start")
    ).agg(F.count("*").alias("trips"))
    since = F.timestamp_diff("HOUR", F.lit(past_from).cast("timestamp_ntz"), F.col("hour_start"))
    demand = demand.withColumn("hour", since).withColumn("slot", F.col("hour") % WEEK_HOURS)

    hours = F.floor((F.lit(past_hours - 1) - F.col("slot")) / WEEK_HOURS) + 1
    past = demand.where(F.col("hour") < past_hours).groupBy("pu_location_id", "slot").agg(
        F.sum("trips").alias("total"), F.sum(F.col("trips") * F.col("trips")).alias("squares")
    )
    spread = (F.col("squares") - F.col("total") * F.col("total") / hours) / F.greatest(hours - 1, F.lit(1))
    usual = past.select(
        "pu_location_id", "slot", (F.col("total") / hours).alias("usual"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("spread")
    )
    judged = demand.where((F.col("hour") >= past_hours) & (F.col("trips") >= min_trips)).join(usual, ["pu_location_id", "slot"], "left")
    found = judged.select(
        "pu_location_id", "hour_start", "trips",
        F.coalesce("usual", F.lit(0.0)).alias("usual_trips"), F.coalesce("spread", F.lit(0.0)).alias("deviation"),
    ).where(F.col("trips") > F.col("usual_trips") + deviations * F.col("deviation"))
    names = zones.select(F.col("location_id").alias("pu_location_id"), "zone")
    return lookup(found, names, "pu_location_id").select("pu_location_id", "hour_start", "zone", "trips", "usual_trips", "deviation")


def run_trip_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = clean_trips(read_table(spark, tables_dir, "trips"))
    return trip_surges(trips, read_table(spark, tables_dir, "taxi_zones"), PAST_FROM, JUDGED_FROM)


TRIP_SURGES_SQL = f"""
WITH d AS (SELECT pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
           FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1, 2),
h AS (SELECT h FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-05-01', INTERVAL 1 HOUR) r(h)),
u AS (SELECT z.pu_location_id, isodow(h) AS day, hour(h) AS hour, avg(coalesce(trips, 0)) AS usual, stddev_samp(coalesce(trips, 0)) AS spread
      FROM (SELECT DISTINCT pu_location_id FROM d) z CROSS JOIN h
      LEFT JOIN d ON d.pu_location_id = z.pu_location_id AND d.hour_start = h GROUP BY 1, 2, 3)
SELECT d.pu_location_id, hour_start, zone, trips, usual AS usual_trips, spread AS deviation
FROM d JOIN u ON u.pu_location_id = d.pu_location_id AND day = isodow(hour_start) AND u.hour = hour(hour_start)
LEFT JOIN taxi_zones ON location_id = d.pu_location_id
WHERE hour_start >= TIMESTAMP '2025-05-01' AND trips >= 5 AND trips > usual + 3 * spread
"""
