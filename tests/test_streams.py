"""Streams over many small files: results don't depend on how many files a micro-batch takes."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.sources import schemas
from strata.streaming import live, stations, trips
from strata.streaming.control import LISTING_TASKS, run_to_end
from strata.streaming.windows import read_windows, tumbling_window_aggregate

HOUR = 1_741_003_200
#: Made-up polls of (station, report time, bikes). The second moves the watermark past the first hour, so the third
#: has a late report, and one that repeats an earlier report.
POLLS = [
    [(1, HOUR + 60, 4), (2, HOUR + 120, 6)],
    [(1, HOUR + 7_200, 8)],
    [(2, HOUR + 180, 9), (1, HOUR + 7_200, 8), (2, HOUR + 7_260, 2)],
]


@pytest.fixture()
def polls(scratch) -> str:
    for i, reports in enumerate(POLLS):
        os.makedirs(f"{scratch}/in/{i}")
        found = [{"station_id": s, "last_reported": t, "num_bikes_available": n} for s, t, n in reports]
        with open(f"{scratch}/in/{i}/poll.json", "w") as f:
            json.dump({"last_updated": HOUR + i, "ttl": 0, "version": "1", "data": {"stations": found}}, f)
        os.utime(f"{scratch}/in/{i}/poll.json", (HOUR + i, HOUR + i))
    return f"{scratch}/in"


def batches(scratch: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{scratch}/checkpoint/commits"))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_hourly_bikes(spark, scratch, polls, files):
    stations.run_hourly_bikes_stream(spark, polls, f"{scratch}/checkpoint", f"{scratch}/out", files)
    found = {(r.window_start.hour, r.station_id): (r.reports, r.mean_bikes) for r in stations.read_hourly_bikes(spark, f"{scratch}/out").collect()}
    assert found == {(12, 1): (1, 4.0), (12, 2): (1, 6.0), (14, 1): (2, 8.0), (14, 2): (1, 2.0)}


@pytest.mark.parametrize("files", [1, 2, 3])
def test_reports_once(spark, scratch, polls, files):
    stations.run_dedup_stream(spark, polls, f"{scratch}/checkpoint", f"{scratch}/out", files)
    found = sorted((r.station_id, r.last_reported - HOUR) for r in stations.read_deduplicated(spark, f"{scratch}/out").collect())
    assert found == [(1, 60), (1, 7_200), (2, 120), (2, 7_260)]


@pytest.mark.parametrize("files", [1, 2, 3])
def test_live_tables(spark, scratch, polls, files):
    live.run_live_stream(spark, polls, f"{scratch}/checkpoint", f"{scratch}/out", files)
    found = {r.table_name: (r.row_count, r.reports) for r in live.live_table_sizes(spark, f"{scratch}/out").collect()}
    assert found == {"quarantine": (0, 0), "latest": (2, 2), "open_hours": (2, 3), "closed_hours": (2, 2)}


def test_small_polls_share_a_batch(spark, scratch, polls):
    info = spark.createDataFrame([(1, "Made-up Square", 20)], "station_id bigint, name string, capacity int")
    for _ in range(2):
        stations.run_enrich_stream(spark, polls, info, f"{scratch}/checkpoint", f"{scratch}/out")
    found = sorted((r.station_id, r.num_bikes_available, r.name) for r in stations.read_enriched(spark, f"{scratch}/out").collect())
    assert found == sorted((s, n, "Made-up Square" if s == 1 else None) for reports in POLLS for s, _, n in reports)
    assert batches(scratch) == 1


def test_polls_are_parsed_once(spark, scratch, polls):
    """However many tables a batch updates."""
    read = spark.sparkContext.accumulator(0)

    def parsed(number: int) -> bool:
        read.add(1)
        return True

    marked = stations.status_file_stream(spark, polls).where(F.udf(parsed, "boolean")("last_updated"))
    for name, update in (("live", live.live_tables), ("once", stations.deduplicated_reports)):
        before = read.value
        run_to_end(marked.writeStream.foreachBatch(update(f"{scratch}/{name}")), f"{scratch}/{name}-checkpoint")
        assert read.value - before == len(POLLS)


def test_few_tasks_look_up_the_files_of_a_batch(spark, scratch, polls):
    """And other queries of the session keep their setting."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(key), []
    stream = stations.status_file_stream(spark, polls).writeStream
    run_to_end(stream.foreachBatch(lambda batch, _: during.append(int(spark.conf.get(key)))), f"{scratch}/checkpoint", spark)
    assert during == [LISTING_TASKS] and spark.conf.get(key) == before


def test_files_are_read_once_for_sums_per_window(spark, scratch, polls):
    read = spark.sparkContext.accumulator(0)

    def counted(number: int) -> bool:
        read.add(1)
        return True

    def events(batch):
        return batch.where(F.udf(counted, "boolean")("last_updated")).select("delivery", F.timestamp_seconds("last_updated").alias("event_time"))

    add = tumbling_window_aggregate(f"{scratch}/out", events, [], "1 hour", "1 hour", {"polls": F.count(F.lit(1))})
    run_to_end(stations.status_file_stream(spark, polls).writeStream.foreachBatch(add), f"{scratch}/checkpoint")
    assert [row.polls for row in read_windows(spark, f"{scratch}/out", "", "polls bigint").collect()] == [len(POLLS)]
    assert read.value == len(POLLS)


def trip_file(spark, folder: str, place: int, *pickups: datetime) -> None:
    """One file of made-up trips that cost 10 each."""
    rows = spark.createDataFrame([(pickup, 10.0) for pickup in pickups], "tpep_pickup_datetime timestamp_ntz, total_amount double").coalesce(1)
    known = {"tpep_pickup_datetime", "total_amount"}
    rows.selectExpr(*[f.name if f.name in known else f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in schemas.TRIPS]).write.parquet(f"{folder}/{place}")
    for name in os.listdir(f"{folder}/{place}"):
        os.utime(f"{folder}/{place}/{name}", (HOUR + place, HOUR + place))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_hourly_trips(spark, scratch, files):
    for place, hour in enumerate((8, 12, 9)):
        trip_file(spark, f"{scratch}/in", place, datetime(2025, 3, 3, hour, 30), datetime(2025, 3, 3, 12, 5))
    trips.run_hourly_trip_stream(spark, f"{scratch}/in", f"{scratch}/checkpoint", f"{scratch}/out", files)
    found = {r.window_start.hour: (r.trips, r.revenue) for r in trips.read_hourly_trip_counts(spark, f"{scratch}/out").collect()}
    assert found == {8: (1, 10.0), 12: (4, 40.0)}


def test_trips_after_a_restart(spark, scratch):
    """The watermark outlives the stop: the trip at 9 comes too late for it."""
    for arriving in ((8, 12), (9, 13)):
        for hour in arriving:
            trip_file(spark, f"{scratch}/in", hour if hour != 9 else 14, datetime(2025, 3, 3, hour, 30))
        trips.run_hourly_trip_stream(spark, f"{scratch}/in", f"{scratch}/checkpoint", f"{scratch}/out")
    assert {r.window_start.hour: r.trips for r in trips.read_hourly_trip_counts(spark, f"{scratch}/out").collect()} == {8: 1, 12: 1, 13: 1}
    assert batches(scratch) == 2
