"""Exact percentiles per group without gathering a group in one task's memory.

Spark's exact ``percentile``/``median`` keep every distinct value of a group in one
buffer, so a group holding a large share of the data must fit in one task's memory. When
a group is larger than that allows, the exact answer is found by distributed selection:

1. Per group, a mergeable quantile sketch (``percentile_approx``) gives two values that
   provably enclose each needed order statistic: its rank error is at most
   ``n / accuracy`` and the bounds are taken ``2 / accuracy`` either side of the target.
   Exact min and max replace a bound that would fall off either end, and are the bounds
   of groups of at most ``4 * accuracy`` rows, which are kept whole.
2. One pass counts, per group and target, the rows strictly below the lower bound (a
   partial aggregate) and keeps only the rows between the bounds: about
   ``4 / accuracy`` of the group. Each percentile needs the two order statistics around
   its position ``(n - 1) * p``; each is tracked as a target of its own.
3. While a target's candidate set is still large and holds more than one value, a grid
   sketch over the candidates picks the cell that must contain its rank; exact counts
   move its offset, and the set shrinks several hundred times per round. A tie block
   ends the narrowing at once: a set holding one value is the answer.
4. The few rows left per target are numbered by value; the statistics are read off and
   interpolated linearly, exactly as ``percentile`` does.

If a bound ever failed to enclose its target the query raises an error rather than
returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import ensure_checkpoint_dir

DEFAULT_ACCURACY = 10_000
# Groups of at most this many times ``accuracy`` rows are small enough to be numbered
# whole; below that size the sketch's slack can be less than the one row of difference
# between its rank definition and the interpolation position.
SMALL_GROUP_FACTOR = 4
# Candidate sets of at most this many rows are numbered in one window partition.
FINISH_ROWS = 2_000_000
# Grid of the narrowing sketches: each round keeps about 2 / GRID_POINTS + 4 / accuracy of
# a target's candidates, so a round shrinks a large set several hundred times.
GRID_POINTS = 1_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (grouping semantics)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _per_group_join(values: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``values`` with what ``groups`` says of each large group.

    ``groups`` has a few rows per group of over ``SMALL_GROUP_FACTOR * accuracy`` values, so it is
    sent to every task and the values stay where they are: dealt by key, a group would land in one task.
    """
    return null_safe_join(values, F.broadcast(groups), keys, how)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = DEFAULT_ACCURACY,
    materialize: bool = True,
) -> DataFrame:
    """One row per group of ``keys`` with ``n`` (non-NULL values) and, for each name in
    ``probs``, the exact linearly interpolated percentile of ``value``.

    The (keys, value) projection is checkpointed once (unless ``materialize`` is off
    because the caller already cut the lineage), so the upstream plan runs a single time;
    the rows of large groups are checkpointed once more on their own.
    Groups of at most ``4 * accuracy`` values use Spark's in-memory exact ``percentile``;
    only larger groups take the distributed selection above.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        vals = vals.checkpoint(eager=True)
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    small_limit = SMALL_GROUP_FACTOR * accuracy
    largest = sizes.agg(F.max("_n")).first()[0]
    if largest is None or largest <= small_limit:
        return _in_memory_percentiles(vals, keys, probs)
    # Only groups too large for one task's memory take the distributed path; their keys
    # are few: at most (rows / small_limit).
    large = sizes.where(F.col("_n") > small_limit).select(*keys)
    small_part = _in_memory_percentiles(_per_group_join(vals, large, keys, how="left_anti"), keys, probs)
    large_vals = _per_group_join(vals, large, keys, how="left_semi").checkpoint(eager=True)
    large_part = _banded_percentiles(large_vals, keys, probs, accuracy)
    return small_part.unionByName(large_part)


def _in_memory_percentiles(vals: DataFrame, keys: list[str], probs: Mapping[str, float]) -> DataFrame:
    """Spark's exact ``percentile`` per group; used only for groups of bounded size."""
    names = list(probs)
    return vals.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile("_v", [float(probs[n]) for n in names]).alias("_p"),
    ).select(*keys, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def _banded_percentiles(
    vals: DataFrame,
    keys: list[str],
    probs: Mapping[str, float],
    accuracy: int,
    finish_rows: int = FINISH_ROWS,
) -> DataFrame:
    names = list(probs)
    k = len(names)
    margin = 2.0 / accuracy
    small_group = SMALL_GROUP_FACTOR * accuracy
    tkeys = keys + ["_t"]

    # Round 1: one sketch per group bounds every target; keep the rows between the bounds.
    lows = [max(0.0, probs[n] - margin) for n in names]
    highs = [min(1.0, probs[n] + margin) for n in names]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_q"),
    )
    small = F.col("_n") <= small_group
    bounds = sketch.select(
        *keys,
        "_n",
        *[
            (F.col("_min") if lows[i] == 0.0 else F.when(small, F.col("_min")).otherwise(F.col("_q")[i])).alias(f"_lo{i}")
            for i in range(k)
        ],
        *[
            (F.col("_max") if highs[i] == 1.0 else F.when(small, F.col("_max")).otherwise(F.col("_q")[k + i])).alias(f"_hi{i}")
            for i in range(k)
        ],
    )
    # One row per group: stored once, so the sketch is not recomputed by each branch below.
    bounds = bounds.checkpoint(eager=True)
    tagged = _per_group_join(vals, bounds, keys)

    # Each percentile needs two order statistics (floor and ceiling of its position); each
    # becomes a target "_t" of its own, with one rank "_rank" to find.
    in_band = F.array_compact(
        F.array(
            *[
                F.when((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")), F.array(F.lit(2 * i), F.lit(2 * i + 1)))
                for i in range(k)
            ]
        )
    )
    candidates = tagged.select(*keys, "_v", F.explode(F.flatten(in_band)).alias("_t"))
    below = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)]
    )
    per_group = null_safe_join(bounds.select(*keys, "_n"), below, keys)
    targets = per_group.select(
        *keys,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(2 * i + side).alias("_t"),
                        F.col(f"_below{i}").alias("_below"),
                        ((F.col("_n") - 1) * F.lit(probs[names[i]])).alias("_pos"),
                    )
                    for i in range(k)
                    for side in (0, 1)
                ]
            )
        ),
    )
    targets = targets.withColumn(
        "_rank", F.when(F.col("_t") % 2 == 0, F.floor("_pos")).otherwise(F.ceil("_pos")).cast("long")
    )
    candidates = candidates.checkpoint(eager=True)
    targets = targets.checkpoint(eager=True)

    # Later rounds: narrow each target's candidates with a grid sketch until every
    # candidate set is small or holds a single value.
    grid = [i / GRID_POINTS for i in range(GRID_POINTS + 1)]
    before = None
    while True:
        stats = candidates.groupBy(*tkeys).agg(
            F.count(F.lit(1)).alias("_m"), F.min("_v").alias("_vmin"), F.max("_v").alias("_vmax")
        )
        open_sets = stats.where((F.col("_m") > finish_rows) & (F.col("_vmin") < F.col("_vmax")))
        left = open_sets.agg(F.sum("_m")).first()[0]
        if left is None or left == before:
            # A round that shrinks no set has met values repeated so often that they fill the
            # sketch's slack; few different ones are then left, and they are counted below.
            break
        before = left
        cells = candidates.groupBy(*tkeys).agg(
            F.count(F.lit(1)).alias("_m"), F.percentile_approx("_v", grid, accuracy).alias("_g")
        )
        local = (F.col("_rank") - F.col("_below")) / F.col("_m")
        i_lo = F.greatest(F.lit(0), F.floor((local - margin) * GRID_POINTS)).cast("int")
        i_hi = F.least(F.lit(GRID_POINTS), F.ceil((local + margin) * GRID_POINTS)).cast("int")
        keep_all = F.col("_m") <= small_group
        window = null_safe_join(targets.select(*tkeys, "_below", "_rank"), cells, tkeys).select(
            *tkeys,
            F.when(keep_all, F.lit(float("-inf"))).otherwise(F.element_at("_g", i_lo + 1)).alias("_lo"),
            F.when(keep_all, F.lit(float("inf"))).otherwise(F.element_at("_g", i_hi + 1)).alias("_hi"),
        )
        window = window.checkpoint(eager=True)
        placed = _per_group_join(candidates, window, tkeys)
        advanced = placed.groupBy(*tkeys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_add"))
        targets = (
            null_safe_join(targets, advanced, tkeys, how="left")
            .withColumn("_below", F.col("_below") + F.coalesce(F.col("_add"), F.lit(0)))
            .drop("_add")
            .checkpoint(eager=True)
        )
        candidates = (
            placed.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .select(*keys, "_v", "_t")
            .checkpoint(eager=True)
        )

    # Finish: a set holding one value answers directly; otherwise count the few values left.
    stats = candidates.groupBy(*tkeys).agg(F.min("_v").alias("_vmin"), F.max("_v").alias("_vmax"))
    uniform = stats.where(F.col("_vmin") == F.col("_vmax")).select(*tkeys, F.col("_vmin").alias("_value"))
    mixed = _per_group_join(candidates, stats.where(F.col("_vmin") < F.col("_vmax")).select(*tkeys), tkeys)
    counted = mixed.groupBy(*tkeys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*tkeys).orderBy("_v"))
    located = null_safe_join(counted.withColumn("_upto", upto), targets.select(*tkeys, "_below", "_rank"), tkeys)
    end = F.col("_below") + F.col("_upto")
    sorted_hits = located.where((F.col("_rank") < end) & (F.col("_rank") >= end - F.col("_c"))).select(
        *tkeys, F.col("_v").alias("_value")
    )
    values = uniform.unionByName(sorted_hits)

    answered = null_safe_join(targets, values, tkeys, how="left")
    checked = F.when(F.col("_value").isNotNull(), F.col("_value")).otherwise(
        F.raise_error(F.lit("percentile bounds did not enclose the target rank"))
    )
    per_side = answered.select(*keys, "_n", "_pos", "_t", checked.alias("_value"))
    per_target = per_side.groupBy(*keys, (F.col("_t") / 2).cast("int").alias("_i")).agg(
        F.first("_n").alias("_n"),
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_t") % 2 == 0, F.col("_value"))).alias("_v0"),
        F.max(F.when(F.col("_t") % 2 == 1, F.col("_value"))).alias("_v1"),
    )
    interpolated = F.col("_v0") + (F.col("_pos") - F.floor("_pos")) * (F.col("_v1") - F.col("_v0"))
    return per_target.groupBy(*keys).agg(
        F.first("_n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("_i") == i, interpolated)).alias(names[i]) for i in range(k)],
    )
