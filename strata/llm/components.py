"""Connected components of a graph whose links are rows, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored, type_of


def forest(links: Iterable[tuple[Hashable, Hashable]]) -> list[tuple[Hashable, Hashable]]:
    """Union-find over ``links``: one (node, smallest node of its group) per non-root node."""
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(x, root(x)) for x in list(parent) if root(x) != x]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``).

    The component is its smallest node. Each task first reduces its own links by union-find;
    then every node hangs its neighbours on the smallest of them, larger and smaller ones in
    turn, until the groups are stars. NULL ends and links of a node to itself count as no
    link. A node with very many links is aggregated map-side and joined with skew handling.
    """
    kind = type_of(links, "a")

    def reduced(batches):
        import pyarrow as pa

        found: list = []
        for batch in batches:
            found = forest(found + list(zip(*(c.to_pylist() for c in batch.columns), strict=True)))
        if found:
            a, b = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict({"a": list(a), "b": list(b)})

    links = links.select("a", "b").where("a is not null and b is not null")
    edges = stored(links.mapInArrow(reduced, f"a {kind}, b {kind}").where("a > b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("low", "b")).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
