"""Hourly trip counts over trip files arriving in a folder.

Rows with a pickup outside the service period are discarded, then trips are counted in
tumbling pickup hours with a two-hour watermark: the watermark of a file is the latest
pickup seen in earlier files minus two hours, and a row whose hour ended at or before it
is dropped. The stream keeps that pickup alone, however long it runs. The query is
checkpointed: stopped and restarted on the same checkpoint it resumes after the last
committed batch and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import ntz_to_instant
from strata.plans.trips import trip_rules
from strata.sources import schemas
from strata.streaming.control import run_to_end
from strata.streaming.lateness import delivery
from strata.streaming.windows import read_windows, tumbling_window_aggregate

WATERMARK = "2 hours"
WINDOW = "1 hour"
#: Files that a micro-batch takes at most.
FILES_PER_BATCH = 200


def trip_file_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trip Parquet files under ``source`` (any depth) as a stream, oldest file first, with the ``delivery`` of each row."""
    return (
        spark.readStream.schema(schemas.TRIPS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
        .select("*", delivery())
    )


def pickups(trips: DataFrame) -> DataFrame:
    """Trips of the service period by the instant of their pickup."""
    in_period = trips.where(trip_rules()["pickup_in_period"])
    return in_period.select("delivery", ntz_to_instant("tpep_pickup_datetime").alias("event_time"), "total_amount")


def run_hourly_trip_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Process every trip file available under ``source`` and stop."""
    sums = {"trips": F.count(F.lit(1)), "revenue": F.sum("total_amount").cast("double")}
    count = tumbling_window_aggregate(output, pickups, [], WINDOW, WATERMARK, sums)
    run_to_end(trip_file_stream(spark, source, files_per_batch).writeStream.foreachBatch(count), checkpoint, spark)


def read_hourly_trip_counts(spark: SparkSession, output: str) -> DataFrame:
    """Trips and revenue of every pickup hour so far, open hours included."""
    return read_windows(spark, output, "", "trips bigint, revenue double")
