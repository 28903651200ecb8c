"""Which rows come late, judged file by file.

Files arrive in the order of their modification times. A row is judged by the largest event time in the
files before its own, so a stream gives the same results however many files a micro-batch takes,
and many small files cost no more batches than a few large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delivery() -> Column:
    """The file that a row was read from; files sort as they arrived."""
    return F.struct(F.col("_metadata.file_modification_time").alias("arrived"), F.col("_metadata.file_path").alias("file")).alias("delivery")


def newest_by_file(rows: DataFrame, time: str) -> DataFrame:
    """``newest``, the largest ``time``, of each ``delivery`` of ``rows``."""
    return rows.groupBy("delivery").agg(F.max(time).alias("newest"))


def with_newest_before(rows: DataFrame, by_file: DataFrame, newest: DataFrame) -> DataFrame:
    """``rows`` with ``newest_before``: the largest time in files before their own (``delivery``), NULL if there is none.

    ``by_file`` is their :func:`newest_by_file`; ``newest`` has the largest time of earlier batches as its only
    column, ``newest``. One row per file of the batch is put in order and broadcast.
    """
    files = by_file.unionByName(newest, allowMissingColumns=True)
    # Earlier batches have no file here and sort first.
    earlier = Window.orderBy(F.col("delivery").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(files.select("delivery", F.max("newest").over(earlier).alias("newest_before"))), "delivery")


def newest_of(by_file: DataFrame, newest: DataFrame) -> DataFrame:
    """``newest`` brought up to date with the files of a batch."""
    return by_file.select("newest").unionByName(newest).agg(F.max("newest").alias("newest"))
