"""Ranking: global ranks, per-group top-k and top-n reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import ensure_checkpoint_dir

_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in its low 33 bits


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be total), without a single-task window.

    The rows are range-partitioned and sorted in parallel, and the sorted result is
    checkpointed to the shared folder so every later read sees the same partitions. Each
    row's rank is then its position inside its partition plus the row count of all earlier
    partitions; that offset table has one row per partition and is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return ranked.drop("_part", "_pos", "_offset")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows numbered 1..k within each group in ``order``; ties never add rows.

    ``row_number`` with a literal ``k`` lets Spark insert a per-group limit before the
    shuffle, so a hot group ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (a report, so the limit is the point).

    ``orderBy().limit()`` plans as a distributed top-k; only ``n`` rows per task move.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
