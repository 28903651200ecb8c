"""Live station tables kept up to date by a stream, whose closed hours settle in a final table.

Each micro-batch of station polls updates four tables under one folder:

* ``quarantine``: reports without a station, a time or a number of bikes;
* ``latest``: each station's report with the largest report time;
* ``open_hours``: reports and bikes per station and hour that later reports may still change;
* ``closed_hours``: the same for hours that ended long enough ago. An hour moves here once, with all
  its stations, into a folder of its own, and later reports for it are ignored.

What a batch needs of the past is ``latest`` and ``open_hours``, a few rows per station. A batch takes many
polls, and each is judged by the polls before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import epoch_seconds_to_instant, instant_to_ntz
from strata.plans.stations import USABLE, flatten_station_status, unusable_reports
from strata.streaming.control import kept, read_left, read_written, run_to_end, slot
from strata.streaming.lateness import newest_by_file, with_newest_before
from strata.streaming.stations import DELAY, POLLS_PER_BATCH, status_file_stream
from strata.streaming.windows import names

HOUR = 3_600
LATEST = "station_id bigint, last_reported bigint, num_bikes_available int, num_docks_available int, batch_id bigint"
HOURS = "station_id bigint, hour bigint, reports bigint, bikes bigint"
QUARANTINE = "station_id bigint, last_reported bigint, num_bikes_available int, num_docks_available int, last_updated bigint"


def _newest(latest: DataFrame) -> int:
    """The largest report time so far; 0 before the first usable report."""
    return latest.agg(F.max("last_reported")).first()[0] or 0


def live_tables(output: str) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that updates the tables under ``output`` with a batch of polls."""

    def update(polls: DataFrame, batch_id: int) -> None:
        # The polls' JSON is parsed once for all tables.
        with kept(flatten_station_status(polls, "delivery").select("delivery", *names(QUARANTINE))) as reports:
            update_tables(reports, batch_id)

    def update_tables(reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        own = slot(output, batch_id)
        known = read_left(spark, output, batch_id, "latest", LATEST)
        counted = read_left(spark, output, batch_id, "open_hours", HOURS)

        def put(table: DataFrame, name: str, by: str) -> None:
            """Write ``table`` in one folder per value of ``by``; a repeated batch replaces its own."""
            table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(f"{output}/{name}")

        put(unusable_reports(reports).drop("delivery").withColumn("batch_id", F.lit(batch_id)), "quarantine", "batch_id")

        usable = reports.where(USABLE)
        row = ["last_reported", "num_bikes_available", "num_docks_available"]
        newest = F.max(F.struct(*row)).alias("newest")
        latest = usable.select("station_id", *row).unionByName(known.drop("batch_id")).groupBy("station_id").agg(newest)
        latest.select("station_id", "newest.*", F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{own}/latest")

        closed_now = _newest(read_written(spark, f"{own}/latest", LATEST)) - DELAY
        hour = F.floor(F.col("last_reported") / HOUR) * HOUR
        judged = with_newest_before(usable, newest_by_file(usable, "last_reported"), known.agg(F.max("last_reported").alias("newest")))
        new = judged.withColumn("hour", hour).where(F.col("hour") + HOUR > F.coalesce("newest_before", F.lit(0)) - DELAY)
        hours = (
            new.select("station_id", "hour", F.lit(1).alias("reports"), F.col("num_bikes_available").alias("bikes"))
            .unionByName(counted)
            .groupBy("station_id", "hour")
            .agg(F.sum("reports").alias("reports"), F.sum("bikes").alias("bikes"))
        )
        closing = F.col("hour") + HOUR <= closed_now
        put(hours.where(closing).repartition("hour"), "closed_hours", "hour")
        hours.where(~closing).write.mode("overwrite").parquet(f"{own}/open_hours")

    return update


def run_live_stream(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = POLLS_PER_BATCH) -> None:
    """Update the live tables with all polls that have arrived under ``source`` since the last run."""
    stream = status_file_stream(spark, source, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(live_tables(output)), checkpoint, spark)


def read_live_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The four tables by name. Hours have ``window_start``, ``station_id``, ``reports`` and ``mean_bikes``."""
    slots = {place: read_written(spark, f"{slot(output, place)}/latest", LATEST) for place in (0, 1)}
    # The slot of the last batch, which read the other.
    current = max(slots, key=lambda place: slots[place].agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])

    def hourly(hours: DataFrame) -> DataFrame:
        start = instant_to_ntz(epoch_seconds_to_instant("hour"))
        return hours.select(start.alias("window_start"), "station_id", "reports", (F.col("bikes") / F.col("reports")).alias("mean_bikes"))

    return {
        "quarantine": read_written(spark, f"{output}/quarantine", QUARANTINE),
        "latest": slots[current].drop("batch_id"),
        "open_hours": hourly(read_written(spark, f"{slot(output, current)}/open_hours", HOURS)),
        "closed_hours": hourly(read_written(spark, f"{output}/closed_hours", HOURS)),
    }


def live_table_sizes(spark: SparkSession, output: str) -> DataFrame:
    """``table_name``, ``row_count`` and ``reports`` (counted in its rows) of each live table."""
    tables = read_live_tables(spark, output)
    sizes = None
    for name, table in tables.items():
        reports = F.coalesce(F.sum("reports"), F.lit(0)) if name.endswith("hours") else F.count("*")
        row = table.agg(F.count("*").alias("row_count"), reports.alias("reports")).select(F.lit(name).alias("table_name"), "row_count", "reports")
        sizes = row if sizes is None else sizes.unionByName(row)
    return sizes
