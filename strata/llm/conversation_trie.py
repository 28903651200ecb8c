"""The prefix tree of many conversations: how often each beginning occurs, and what sharing it saves.

Serving or training on conversations repeats the work for beginnings that they have in common.
Every task inserts its conversations into a z-fast trie and hands on one row per different
prefix, so a beginning that a third of all conversations share is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, stored, type_of
from strata.llm.zfast_trie import Prefix, ZFastTrie
from strata.operators.joins import hot_keys, salted_left_join

ROOT = bytes(16)
#: Prefixes that a task holds before it hands them on and starts a new trie.
HELD_PREFIXES = 300_000
#: Nodes with this share of all nodes as children are joined apart.
HOT_SHARE = 0.001


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id``, ``path`` (a key for each of its prefixes) and ``sizes`` (bytes of each text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts are empty.
    Turns are in the order of ``turn``, NULL first; turns that share a number are in an order that
    depends on their content alone. ``conversations`` has every ``conv_id``, as some may have no
    turns. Rows without ``conv_id`` belong to no conversation. Texts become keys before rows are
    brought together, so a conversation takes 24 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    kept = turns.where("conv_id is not null").select("conv_id", F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    every = conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(kept.schema["turn"].dataType).alias("turn"))
    whole = kept.unionByName(every).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def step(batch):
        paths = []
        for keys in batch.column("keys").to_pylist():
            path, key = [], ROOT
            for turn in keys:
                key = hashlib.blake2b(key + turn, digest_size=16).digest()
                path.append(key)
            paths.append(path)
        yield {"conv_id": batch.column("conv_id"), "path": pa.array(paths, pa.list_(pa.binary())), "sizes": batch.column("sizes")}

    parts = whole.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))
    return map_batches(parts, step, f"conv_id {type_of(turns, 'conv_id')}, path array<binary>, sizes array<bigint>")


def _prefixes(paths: DataFrame) -> DataFrame:
    """Prefixes of each task's conversations; ``fresh`` and ``leaf`` of ``paths`` are those of the trie."""
    kind = type_of(paths, "conv_id")
    names = ["node", "parent", "depth", "size", "conv_id", "n_convs", "total", "own", "n_leaves"]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7]

    def rows_of(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        held: list[Prefix] = []
        for prefix in trie.prefixes():
            held.append(prefix)
            if len(held) == 50_000:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(rows: list[Prefix]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie(ROOT)
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "path", "sizes", "fresh", "leaf")), strict=True):
                trie.insert(*row)
                if trie.held > HELD_PREFIXES:
                    yield from rows_of(trie)
                    trie = ZFastTrie(ROOT)
        yield from rows_of(trie)

    schema = "node binary, parent binary, depth bigint, size bigint, conv_id bigint, n_convs bigint, total bigint, own bigint, n_leaves bigint"
    found = paths.select(F.col("conv_id").cast("long").alias("conv_id"), "path", "sizes", "fresh", "leaf").mapInArrow(build, schema)
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per different prefix of the conversations, the empty one included.

    ``paths`` comes from :func:`conversation_paths`. A node has its key ``node``, ``depth`` (turns),
    ``conv_id`` (the smallest of its members, the conversations that begin with it),
    ``parent_conv_id`` (the same of the prefix one turn shorter; NULL for the root), ``n_convs``
    (members), ``n_children`` (prefixes one turn longer), ``n_leaves`` (prefixes without children
    from here on, itself included) and ``saved_bytes``: text that needn't be repeated if every
    prefix from here on is handled once. No conversations give no rows.
    """
    fresh, leaf = F.lit(None).cast("long").alias("fresh"), F.lit(False).alias("leaf")
    counted = _prefixes(paths.select("*", fresh, leaf)).groupBy("node").agg(
        *[F.first(name).alias(name) for name in ("parent", "depth")],
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("total").alias("total"),
    )
    counted = stored(counted, "prefixes")
    children = counted.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(counted.join(children, "node", "left").fillna(0, ["n_children"]), "prefixes")
    # A node counts once below each of its prefixes: in the path of its smallest member, whose nodes
    # are all those from some depth on.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("fresh"), (F.max_by("n_children", "depth") == 0).alias("leaf"))
    once = _prefixes(paths.join(owners, "conv_id")).groupBy("node").agg(F.sum("own").alias("own"), F.sum("n_leaves").alias("n_leaves"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    buckets = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = salted_left_join(nodes, above, "parent", hot_keys(nodes, "parent", HOT_SHARE), buckets)
    return named.join(once, "node").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("total") - F.col("own")).alias("saved_bytes")
    )
