"""Grouped statistics and key-skew profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_n


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, min, max and sample deviation of ``value`` per key.

    All five are algebraic, so Spark aggregates partially in every task and a hot key
    costs one partial row per task. The deviation is NULL for a one-row group.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("votes"),
        F.avg(v.cast("double")).alias("mean_rating"),
        F.min(v).alias("min_rating"),
        F.max(v).alias("max_rating"),
        F.stddev_samp(v.cast("double")).alias("stddev_rating"),
    )


def key_skew_profile(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` heaviest values of ``key`` (NULL is one value) with their share of rows and
    their ratio to the mean rows per key.

    Counting per key is a partial aggregate; totals come in as scalar subqueries and the
    top ``n`` is a distributed top-k, so no step gathers the keys in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total_rows = df.select(F.count(F.lit(1))).scalar()
    distinct_keys = counts.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col(key).asc_nulls_last()]
    top = top_n(counts, order, n)
    return top.select(
        "rank",
        key,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / total_rows).cast("double").alias("share"),
        (F.col("rows") / (total_rows / distinct_keys)).cast("double").alias("ratio_to_mean"),
    )
