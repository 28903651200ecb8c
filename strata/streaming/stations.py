"""Streaming jobs over station-feed polls arriving as JSON documents in a folder.

* :func:`run_enrich_stream` flattens each poll and adds the station's name and capacity
  from the static reference feed (a stream-static join), appending to a Parquet sink
  whose commit log makes the output exactly-once across restarts.
* :func:`run_hourly_bikes_stream` keeps an hourly mean of available bikes per station,
  with a 30-minute watermark on report time.
* :func:`run_dedup_stream` drops repeated (station, report time) reports; the watermark
  bounds what it must remember of earlier ones.

Polls are small, so a micro-batch takes many of them; each is still judged by the polls before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import epoch_seconds_to_instant, safe_ratio
from strata.operators.dedup import smallest_per_key
from strata.plans.stations import flatten_station_status
from strata.sources import schemas
from strata.streaming.control import kept, read_left, read_written, run_to_end, slot
from strata.streaming.lateness import delivery, newest_by_file, newest_of, with_newest_before
from strata.streaming.windows import names, read_windows, tumbling_window_aggregate

WATERMARK = "30 minutes"
DELAY = 30 * 60
WINDOW = "1 hour"
#: Polls that a micro-batch takes at most.
POLLS_PER_BATCH = 1_000

ENRICHED_COLUMNS = [
    "last_updated", "station_id", "num_bikes_available", "num_docks_available", "last_reported", "name", "capacity",
]
REPORTS = "station_id bigint, last_reported bigint, num_bikes_available int, num_docks_available int"
REPORT_KEYS = "station_id bigint, last_reported bigint"


def status_file_stream(spark: SparkSession, source: str, files_per_batch: int = POLLS_PER_BATCH) -> DataFrame:
    """Station-status JSON documents under ``source`` (any depth) as a stream of polls, each with its ``delivery``."""
    return (
        spark.readStream.schema(schemas.STATION_STATUS)
        .option("multiLine", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .json(source)
        .select("*", delivery())
    )


def enriched_reports(polls: DataFrame, info: DataFrame) -> DataFrame:
    stations = info.select("station_id", "name", "capacity")
    return flatten_station_status(polls).join(stations, "station_id", "left").select(*ENRICHED_COLUMNS)


def run_enrich_stream(
    spark: SparkSession, source: str, info: DataFrame, checkpoint: str, output: str, files_per_batch: int = POLLS_PER_BATCH
) -> None:
    """Append every flattened, enriched report of the available polls to ``output``."""
    stream = enriched_reports(status_file_stream(spark, source, files_per_batch), info)
    run_to_end(stream.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, spark)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*ENRICHED_COLUMNS)


def _events(polls: DataFrame) -> DataFrame:
    return flatten_station_status(polls, "delivery").withColumn("event_time", epoch_seconds_to_instant("last_reported"))


def run_hourly_bikes_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = POLLS_PER_BATCH
) -> None:
    """Add the reports of the available polls to the sums per station and UTC hour of report time."""
    bikes = F.col("num_bikes_available")
    sums = {"reports": F.count(F.lit(1)), "known": F.count(bikes), "bikes": F.sum(bikes)}
    add = tumbling_window_aggregate(output, _events, ["station_id"], WINDOW, WATERMARK, sums)
    run_to_end(status_file_stream(spark, source, files_per_batch).writeStream.foreachBatch(add), checkpoint, spark)


def read_hourly_bikes(spark: SparkSession, output: str) -> DataFrame:
    """Reports and mean available bikes per station and hour."""
    hours = read_windows(spark, output, "station_id bigint", "reports bigint, known bigint, bikes bigint")
    return hours.select("window_start", "station_id", "reports", safe_ratio("bikes", "known").alias("mean_bikes"))


def deduplicated_reports(output: str) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that writes each (station, report time) once under ``output``.

    A report strictly older than the watermark of its poll is dropped, so only the keys of younger ones
    are remembered.
    """

    def update(polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        past = read_left(spark, output, batch_id, "newest", "newest bigint")
        known = read_left(spark, output, batch_id, "recent", REPORT_KEYS)

        own = f"{output}/reports/batch_id={batch_id}"
        newest = f"{slot(output, batch_id)}/newest"
        # The polls' JSON is parsed once.
        with kept(flatten_station_status(polls, "delivery").select("delivery", *names(REPORTS))) as reports:
            by_file = newest_by_file(reports, "last_reported")
            judged = with_newest_before(reports, by_file, past)
            on_time = judged.where(F.coalesce(F.col("last_reported") >= F.col("newest_before") - DELAY, F.lit(True))).drop("newest_before")
            once = smallest_per_key(on_time, ["station_id", "last_reported"], ["delivery"]).drop("delivery")
            seen = once["station_id"].eqNullSafe(known["station_id"]) & once["last_reported"].eqNullSafe(known["last_reported"])
            once.join(known, seen, "left_anti").write.mode("overwrite").parquet(own)
            newest_of(by_file, past).write.mode("overwrite").parquet(newest)

        keys = spark.read.schema(REPORT_KEYS).parquet(own).unionByName(known)
        young = F.coalesce(F.col("last_reported") >= F.col("newest") - DELAY, F.lit(True))
        recent = keys.crossJoin(F.broadcast(spark.read.schema("newest bigint").parquet(newest))).where(young).drop("newest")
        recent.write.mode("overwrite").parquet(f"{slot(output, batch_id)}/recent")

    return update


def run_dedup_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = POLLS_PER_BATCH
) -> None:
    stream = status_file_stream(spark, source, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(deduplicated_reports(output)), checkpoint, spark)


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    return read_written(spark, f"{output}/reports", REPORTS).select(*names(REPORTS))
