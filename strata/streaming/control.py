"""Starting streaming queries, and the small tables that one micro-batch leaves to the next.

Such tables lie in two slots that batches write in turn, so a batch that is run again after a failure
finds what the batch before it left, and gives the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


#: Tasks that look up the files of a micro-batch. Spark would start one for each file.
LISTING_TASKS = 16


def run_to_end(writer: DataStreamWriter, checkpoint: str, spark: SparkSession | None = None) -> None:
    """Start ``writer`` on ``checkpoint``, process all input available now, and stop.

    ``spark`` is the session that reads the stream; without it, the active one.
    """
    conf, key = (spark or SparkSession.active()).conf, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = conf.get(key)
    conf.set(key, LISTING_TASKS)
    try:
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        conf.set(key, before)


@contextmanager
def kept(table: DataFrame) -> Iterator[DataFrame]:
    """``table``, computed once for all uses inside the ``with`` block."""
    table = table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def slot(output: str, batch_id: int) -> str:
    """The folder for what batch ``batch_id`` leaves to the next."""
    return f"{output}/state/{batch_id % 2}"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if no batch has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_left(spark: SparkSession, output: str, batch_id: int, name: str, schema: str) -> DataFrame:
    """Table ``name`` as the batch before ``batch_id`` left it; no rows for the first batch."""
    return read_written(spark, f"{slot(output, batch_id - 1)}/{name}", schema) if batch_id else spark.createDataFrame([], schema)
