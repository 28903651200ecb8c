"""Data layout: redistributing a table by key, and keeping a shared table computed while several analyses read it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by(df: DataFrame, n: int, keys: Sequence[str], tag: str | None = None) -> DataFrame:
    """Hash-partition into exactly ``n`` partitions on ``keys``: all rows of a key share one
    partition, so later joins or aggregations on those keys need no further shuffle.

    A fixed ``n`` is kept as is by adaptive execution. With ``tag`` set, each row carries
    the id of the partition that holds it.
    """
    out = df.repartition(n, *keys)
    if tag:
        out = out.withColumn(tag, F.spark_partition_id())
    return out


@contextmanager
def materialized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` computed once while several analyses read it, then release it.

    The table is persisted (spilling to local disk when memory is short) and counted so
    it is built before the first reader; blocks lost with an executor are rebuilt from
    lineage. Use it around the actions that share the table: results left lazy past the
    block would recompute it.
    """
    kept = df.persist(level)
    kept.count()
    try:
        yield kept
    finally:
        kept.unpersist()
