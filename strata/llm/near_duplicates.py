"""Near-duplicate documents: SuperMinHash bands, exact verification, union-find grouping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components, forest
from strata.llm.minhash import bands, signatures
from strata.llm.tables import map_batches, stored, type_of
from strata.llm.words import Words, mixed, text_blocks

#: Signature slots and slots per band. Two sets with similarity s share no band with
#: probability (1 - s**5)**25: 5e-5 at 0.8, 1e-10 at 0.9.
SLOTS, BAND_ROWS = 125, 5
#: Documents and shingles that are compared with each other at a time.
CHUNK_DOCS, CHUNK_SHINGLES = 256, 1 << 16


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and the bounds of each set."""
    _, owner, hashes = words.runs(length, short=True)
    cuts = np.searchsorted(owner, np.arange(len(words.bounds)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _keys(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """16 bytes per set, equal for equal sets only."""
    halves = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(mixed(elements ^ np.uint64(salt)), out=sums[1:])
        halves.append(sums[bounds[1:]] - sums[bounds[:-1]])
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(bounds) - 1, [None, pa.py_buffer(np.column_stack(halves).tobytes())]
    ).cast(pa.binary())


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _signed(docs: DataFrame, length: int) -> DataFrame:
    """Per document: set size, set key and band keys."""

    def step(batch):
        for rows, words in text_blocks(batch.column("text"), fold_case=True):
            elements, bounds = shingle_sets(words, length)
            sizes = np.diff(bounds)
            signed = bands(signatures(elements, np.repeat(np.arange(len(sizes)), sizes), len(sizes), SLOTS), BAND_ROWS)
            yield {
                "doc_id": batch.column("doc_id")[rows],
                "n_shingles": sizes,
                "set_key": _keys(elements, bounds),
                "bands": _lists(signed.ravel(), np.arange(len(sizes) + 1) * signed.shape[1]),
            }

    return map_batches(docs, step, f"doc_id {type_of(docs, 'doc_id')}, n_shingles bigint, set_key binary, bands array<bigint>")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """Set key and shingles of each document."""

    def step(batch):
        for _, words in text_blocks(batch.column("text"), fold_case=True):
            elements, bounds = shingle_sets(words, length)
            yield {"set_key": _keys(elements, bounds), "shingles": _lists(elements, bounds)}

    return map_batches(docs, step, "set_key binary, shingles array<bigint>")


def _stars(buckets: DataFrame) -> DataFrame:
    """(hub, set_key): each member of a bucket with the bucket's most typical member.

    ``buckets`` has (band, set_key). The member whose bands are shared by most others is
    close to the text that a group was copied from, and the same one for most bands.
    """
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "band")
    weight = members.groupBy("set_key").agg(F.sum("n").alias("weight"))
    hubs = (
        members.join(weight, "set_key")
        .groupBy("band")
        .agg(F.max(F.struct("weight", "set_key")).alias("top"))
        .select("band", F.col("top.set_key").alias("hub"))
    )
    return members.join(hubs, "band").where("hub != set_key").select("hub", "set_key").distinct()


def _scaled(similarity: float) -> int:
    return round(similarity * 1_000_000)


def _rest_links(compared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links among the members of a hub's group of which at least one isn't linked to the hub.

    Groups are cut into chunks of bounded size; each task compares one chunk of unlinked
    members with one chunk of the group and returns a spanning forest of the links it finds.
    """
    per_hub = (
        compared.groupBy("hub")
        .agg(F.count("*").alias("docs"), F.sum("size").alias("total"), F.count_if(~F.col("linked")).alias("rest"))
        .where("docs > 1 and rest > 0")
        .select("hub", F.greatest(F.ceil(F.col("docs") / CHUNK_DOCS), F.ceil(F.col("total") / CHUNK_SHINGLES)).alias("chunks"))
    )
    members = (
        compared.join(per_hub, "hub")
        .withColumn("chunk", F.pmod(F.xxhash64("set_key"), "chunks"))
        .join(sets, "set_key")
        .select("hub", "chunk", "linked", F.struct("set_key", "shingles").alias("member"))
    )
    whole = members.groupBy("hub", "chunk").agg(F.collect_list("member").alias("members"))
    rest = members.where(~F.col("linked")).groupBy("hub", "chunk").agg(F.collect_list("member").alias("rest"))
    # Each pair of chunks is a row of its own, wherever its two halves were built.
    pairs = rest.select("hub", "rest").join(whole.select("hub", "members"), "hub").select("rest", "members")
    least = _scaled(similarity)

    def compare(batches):
        for batch in batches:
            for rest, members in zip(*(c for c in batch.columns), strict=True):
                rest, members = rest.values, members.values
                keys = members.field("set_key").to_pylist()
                lists = members.field("shingles")
                values, inverse = np.unique(lists.flatten().to_numpy(), return_inverse=True)
                sizes = lists.value_lengths().to_numpy()
                starts = np.cumsum(sizes) - sizes
                links = []
                for row in rest:
                    own = row["shingles"].values.to_numpy()
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    hit = np.zeros(len(values), np.int64)
                    hit[at[values[at] == own]] = 1
                    common = np.add.reduceat(hit[inverse], starts)
                    close = common * 1_000_000 >= least * (sizes + len(own) - common)
                    links += [(row["set_key"].as_py(), keys[i]) for i in np.flatnonzero(close)]
                found = forest(links)
                if found:
                    a, b = zip(*found, strict=True)
                    yield pa.RecordBatch.from_pydict({"a": list(a), "b": list(b)})

    return pairs.mapInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles are at least ``similarity`` alike.

    Words lie between ASCII white space, with A-Z in lower case; a text with fewer words is
    one shingle. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    row ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` that links lead to,
    itself included) and ``kept`` (the document is its component's smallest).

    Equal sets are one node of the graph, so copies never meet as pairs. Sets that share a
    band of their SuperMinHash signatures are compared in full with the most typical member of
    their group, and those not alike with the rest of the group, in chunks. Documents without
    words are linked with nothing. A row without ``doc_id`` belongs to the group of its text
    but can't name it; a group of such rows has a NULL component and keeps all of them. Rows
    with the same ``doc_id`` and text share their outcome.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(_signed(docs, length), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = filled.groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "bands")).alias("first")
    )
    nodes = stored(nodes.select("set_key", "first.doc_id", "first.bands"), "sets")
    stars = stored(_stars(nodes.select("set_key", F.explode("bands").alias("band"))), "candidates")

    wanted = stars.select("set_key").union(stars.select("hub")).distinct().join(nodes.select("set_key", "doc_id"), "set_key")
    texts = docs.join(wanted.select(F.col("doc_id").alias("wanted")).distinct(), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = stored(
        _sets(texts, length).join(wanted.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "shingles"
    )
    hubs = sets.select(F.col("set_key").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    compared = stored(
        stars.join(sets, "set_key")
        .join(hubs, "hub")
        .select("hub", "set_key", F.size("shingles").alias("size"), F.size("hub_shingles").alias("hub_size"), common.alias("common"))
        .select("hub", "set_key", "size",
                F.expr(f"common * 1000000L >= {_scaled(similarity)}L * (size + hub_size - common)").alias("linked")),
        "compared",
    )
    links = compared.where("linked").select(F.col("hub").alias("a"), F.col("set_key").alias("b"))
    groups = components(links.unionByName(_rest_links(compared, sets, similarity)))
    grouped = nodes.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = grouped.join(smallest, "component", "left").select(
        "set_key", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    rest = filled.join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return rest.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=2)
