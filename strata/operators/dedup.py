"""Keep one row per key.

Both helpers are a single hash aggregate over ``max``/``min`` of a struct, so Spark
combines rows map-side before the shuffle and never buffers a whole group: a key with
millions of copies costs the same per task as a key with one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_kept")
    picked = df.groupBy(*keys).agg(agg(packed).alias("_kept"))
    return picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in order + list(rest)]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values (compared left to right).

    Remaining columns break ties by their largest value, so the result is deterministic.
    """
    return _pick(df, list(keys), list(order), F.max)


def smallest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (strings by code point)."""
    return _pick(df, list(keys), list(order), F.min)
