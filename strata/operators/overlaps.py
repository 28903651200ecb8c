"""How many members two sets share, for all pairs of sets that share any."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Members of one bundle: a bit each of a signed 64-bit integer.
BUNDLE = 63
#: Tasks that the pairs of one bundle are dealt to.
SPREAD = 32


def shared_members(memberships: DataFrame, member: str, owner: str, active_from: int = 1_000) -> DataFrame:
    """(``a``, ``b``, ``shared``): how many members the sets ``a`` < ``b`` have in common, if any.

    ``memberships`` has a row per ``member`` and set (``owner``), without repeats; NULLs are in no
    set. A member of n sets stands for n²/2 pairs. To keep members of very many sets cheap, those of
    at least ``active_from`` are bundled: each set has one integer per bundle with a bit for each of
    up to 63 members, so the pairs of a whole bundle cost as much as those of one member, and they
    are dealt to several tasks. Counts are summed before they are shuffled.
    """
    rows = memberships.select(F.col(member).alias("member"), F.col(owner).alias("owner")).where("member is not null and owner is not null")
    sizes = rows.groupBy("member").agg(F.count("*").alias("sets"))
    active = sizes.where(F.col("sets") >= active_from).select("member")
    usual = rows.join(active, "member", "left_anti")
    pairs = usual.select("member", F.col("owner").alias("a")).join(usual.select("member", F.col("owner").alias("b")), "member").where("a < b")

    groups = max(1, active.count() // (BUNDLE // 2))
    place = Window.partitionBy("group").orderBy("member")
    seats = (
        active.withColumn("group", F.pmod(F.xxhash64("member"), F.lit(groups)))
        .withColumn("seat", F.row_number().over(place) - 1)
        .select("member", "group", F.floor(F.col("seat") / BUNDLE).alias("bundle"), (F.col("seat") % BUNDLE).cast("int").alias("bit"))
    )
    held = rows.join(seats, "member").groupBy("group", "bundle", "owner").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("members"))
    left = held.select("group", "bundle", F.col("owner").alias("a"), F.col("members").alias("own"), F.pmod(F.xxhash64("owner"), F.lit(SPREAD)).cast("int").alias("task"))
    right = held.select("group", "bundle", F.col("owner").alias("b"), "members", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("task"))
    bundled = left.join(right, ["group", "bundle", "task"]).where("a < b and own & members != 0")
    counts = pairs.select("a", "b", F.lit(1).alias("shared")).unionByName(
        bundled.select("a", "b", F.bit_count(F.col("own").bitwiseAND(F.col("members"))).alias("shared"))
    )
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
