"""Joins: lookups and joins that spread hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join adding dimension attributes; by default unmatched facts keep NULLs.

    Spark broadcasts the dimension when its measured size allows, also while the query runs.
    """
    return facts.join(dim, on=on, how=how)


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL excluded).

    At most ``1 / min_share`` keys can qualify, so the result is small by construction
    and safe to broadcast. Counting is a partial aggregate, so hot keys are combined
    map-side.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= F.lit(min_share) * total).select(key)


def salted_left_join(facts: DataFrame, dim: DataFrame, key: str, hot: DataFrame, buckets: int) -> DataFrame:
    """Left join ``facts`` to a keyed ``dim`` with hot and NULL keys spread over ``buckets`` tasks.

    Fact rows of those keys are dealt out by a hash of all their values, so a recomputed task
    deals them alike, and meet the few dimension rows of hot keys by broadcast. All other rows
    join as usual. The output equals ``facts.join(dim, key, "left")`` for any choice of hot keys
    or bucket count.

    ``hot`` is broadcast, so it must be small: :func:`hot_keys` returns at most
    ``1 / min_share`` keys.
    """
    columns = [*facts.columns, *[c for c in dim.columns if c != key]]
    flag = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    flagged = facts.join(flag, on=key, how="left")
    spread = F.col("_hot").isNotNull() | F.col(key).isNull()
    salted = flagged.where(spread).select(*facts.columns).repartition(buckets, F.xxhash64(*facts.columns))
    usual = flagged.where(~spread).select(*facts.columns)
    hot_dim = F.broadcast(dim.join(flag, on=key, how="left_semi"))
    return salted.join(hot_dim, key, "left").select(*columns).unionByName(usual.join(dim, key, "left").select(*columns))
