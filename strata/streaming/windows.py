"""A continuous windowed aggregate over a stream of files with an event-time watermark."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import instant_to_ntz
from strata.streaming.control import kept, read_left, read_written, slot
from strata.streaming.lateness import newest_by_file, newest_of, with_newest_before

NEWEST = "newest timestamp"


def names(schema: str) -> list[str]:
    """The column names of a schema such as ``a int, b string``."""
    return [column.split()[0] for column in schema.split(", ") if column]


def tumbling_window_aggregate(
    output: str,
    events_of: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    window: str,
    delay: str,
    sums: Mapping[str, Column],
) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that adds up events per tumbling ``window`` and ``keys`` under ``output``.

    ``events_of`` makes events of a batch, with their ``event_time`` (an instant) and ``delivery``. The watermark
    of a file trails the latest event time in files before it by ``delay``; rows of windows that ended at
    or before it are dropped. ``sums`` are counts and sums, which each batch writes for its own rows
    (again if it is repeated) and :func:`read_windows` adds up. All that a batch needs of the past is
    the latest event time, however long the stream runs.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        past = read_left(spark, output, batch_id, "newest", NEWEST)
        events = events_of(batch).where("event_time is not null").withColumn("_w", F.window("event_time", window))
        # Rows of one file and window are late together, so they are added up first and the files read once.
        added = events.groupBy("delivery", "_w", *keys).agg(F.max("event_time").alias("_newest"), *[total.alias(name) for name, total in sums.items()])
        with kept(added) as by_window, kept(newest_by_file(by_window, "_newest").coalesce(1)) as by_file:
            judged = with_newest_before(by_window, by_file, past)
            on_time = judged.where(F.coalesce(F.col("_w.end") > F.col("newest_before") - F.expr(f"interval {delay}"), F.lit(True)))
            on_time.groupBy("_w", *keys).agg(*[F.sum(name).alias(name) for name in sums]).select(
                instant_to_ntz("_w.start").alias("window_start"), instant_to_ntz("_w.end").alias("window_end"), *keys, *sums
            ).write.mode("overwrite").parquet(f"{output}/windows/batch_id={batch_id}")
            newest_of(by_file, past).write.mode("overwrite").parquet(f"{slot(output, batch_id)}/newest")

    return update


def read_windows(spark: SparkSession, output: str, keys: str, sums: str) -> DataFrame:
    """The current sums of every window, open ones included, by ``window_start``, ``window_end`` and ``keys``.

    ``keys`` and ``sums`` name the columns with their types.
    """
    schema = ", ".join(filter(None, ["window_start timestamp_ntz, window_end timestamp_ntz", keys, sums]))
    added = read_written(spark, f"{output}/windows", schema)
    return added.groupBy("window_start", "window_end", *names(keys)).agg(*[F.sum(name).alias(name) for name in names(sums)])
