"""Remove passages that an earlier document has already, however the documents differ otherwise.

Every window of words has an anchor, the smallest hash among its short word runs, so equal
windows have equal anchors. Windows whose anchor occurs once in the corpus are left aside. The
others go to the shard of their anchor, where a suffix automaton of the shard's texts tells the
earliest document of each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.automaton import SuffixAutomaton
from strata.llm.tables import map_batches, type_of
from strata.llm.words import Words, run_hashes, text_blocks

#: Words of the runs that anchors are chosen from.
ANCHOR_WORDS = 3
#: Bits of the filter that tells repeated anchors, 8 MB at any corpus size. Anchors that meet
#: in a bit cost time and change no result.
FILTER_BITS = 1 << 26
_SLICE = 1 << 15
#: An anchor found more often than this hands its windows on one by one, each by its own hash.
HOT_ANCHOR = 5_000
#: Words of the texts in one automaton, unless a single anchor has more.
SHARD_WORDS = 50_000


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, text and anchor of each window of a block."""
    starts, owners, _ = words.runs(window)
    last = len(words.hashes) - ANCHOR_WORDS + 1
    if not len(starts):
        return starts, owners, np.zeros(0, np.uint64)
    at = np.arange(last)
    least, covered, span = run_hashes(words.hashes, at, at + ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return starts, owners, least[starts]


def _new(owners: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Where a window's anchor differs from that of the window before it."""
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
    return change


def _filters(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit sets of the anchors that occur more than once, and of those that are hot."""

    def anchors(batch):
        for _, words in text_blocks(batch.column("text")):
            _, owners, found = window_anchors(words, window)
            yield {"anchor": found[_new(owners, found)].view(np.int64)}

    def pack(slices):
        for batch in slices:
            for place, repeated, hot in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bits = np.zeros((2, _SLICE), bool)
                bits[0, repeated] = True
                bits[1, hot] = True
                yield pa.RecordBatch.from_pydict({"slice": [place], "bits": [np.packbits(bits, axis=1).tobytes()]})

    counts = map_batches(docs.select("text"), anchors, "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bit = F.pmod("anchor", F.lit(FILTER_BITS))
    slices = (
        counts.select(F.floor(bit / _SLICE).alias("slice"), (bit % _SLICE).cast("int").alias("bit"), (F.col("n") > HOT_ANCHOR).alias("hot"))
        .groupBy("slice", "bit")
        .agg(F.max("hot").alias("hot"))
        .groupBy("slice")
        .agg(F.collect_list("bit").alias("repeated"), F.collect_list(F.when(F.col("hot"), F.col("bit"))).alias("hot"))
        .mapInArrow(pack, "slice bigint, bits binary")
    )
    whole = np.zeros((2, FILTER_BITS // 8), np.uint8)
    for place, bits in slices.toLocalIterator():
        start = place * _SLICE // 8
        whole[:, start : start + _SLICE // 8] = np.frombuffer(bits, np.uint8).reshape(2, -1)
    return whole[0], whole[1]


def _has(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = (anchors & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of each text whose windows share a repeated anchor, with their words."""
    filters = docs.sparkSession.sparkContext.broadcast(_filters(docs, window))

    def step(batch):
        repeated, hot = filters.value
        for rows, words in text_blocks(batch.column("text")):
            starts, owners, anchors = window_anchors(words, window)
            kept = _has(repeated, anchors)
            starts, owners, anchors = starts[kept], owners[kept], anchors[kept]
            if not len(starts):
                continue
            single = _has(hot, anchors)
            begin = _new(owners, anchors) | single
            begin[1:] |= starts[1:] != starts[:-1] + 1
            begin = np.flatnonzero(begin)
            first, end = starts[begin], starts[np.append(begin[1:], len(starts)) - 1] + window
            content = run_hashes(words.hashes, first, end)
            sizes = end - first
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            places = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first, sizes)
            owner = pa.array(owners[begin])
            yield {
                "doc_id": batch.column("doc_id")[rows].take(owner),
                "text_key": batch.column("text_key")[rows].take(owner),
                "start": first - words.bounds[owners[begin]],
                "anchor": np.where(single[begin], content, anchors[begin]).view(np.int64),
                "content": content.view(np.int64),
                "words": pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array((words.hashes[places] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                ),
            }

    kind = type_of(docs, "doc_id")
    return map_batches(
        docs, step, f"doc_id {kind}, text_key bigint, start bigint, anchor bigint, content bigint, words array<int>"
    )


def _earliest(contents: DataFrame, window: int) -> DataFrame:
    """For each distinct stretch: the earliest document of each of its windows.

    All stretches of an anchor must lie in one partition.
    """
    kind = type_of(contents, "first")

    def resolve(shard: list[tuple]):
        texts = sorted((first, words) for _, _, first, words in shard)
        automaton = SuffixAutomaton(texts)
        anchors, names, _, words = zip(*shard, strict=True)
        return pa.RecordBatch.from_pydict(
            {"anchor": anchors, "content": names, "earliest": [automaton.earliest(w, window) for w in words]}
        )

    def lone_rows(anchors: np.ndarray) -> pa.Array:
        """Whether each row's anchor has no other stretch. At the ends of a batch that isn't known, so it counts as no."""
        alone = np.ones(len(anchors) + 1, bool)
        alone[1:-1] = anchors[1:] != anchors[:-1]
        alone[[0, -1]] = False
        return pa.array(alone[:-1] & alone[1:])

    def same_for_all(rows: pa.RecordBatch) -> pa.RecordBatch:
        """Stretches that share no window with another: all their windows first come in their own first document."""
        counts = rows.column("words").value_lengths().to_numpy(zero_copy_only=False) - window + 1
        documents = rows.column("first").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        earliest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), documents)
        return pa.RecordBatch.from_arrays([rows.column("anchor"), rows.column("content"), earliest], ["anchor", "content", "earliest"])

    def step(batches):
        shard, held, before = [], 0, None
        for batch in batches:
            single = lone_rows(batch.column("anchor").to_numpy())
            yield same_for_all(batch.filter(single))
            for row in zip(*(c.to_pylist() for c in batch.filter(pc.invert(single)).columns), strict=True):
                if held > SHARD_WORDS and row[0] != before:
                    yield resolve(shard)
                    shard, held = [], 0
                shard.append(row)
                held += len(row[3])
                before = row[0]
        if shard:
            yield resolve(shard)

    return (
        contents.select("anchor", "content", "first", "words")
        .sortWithinPartitions("anchor")
        .mapInArrow(step, f"anchor bigint, content bigint, earliest array<{kind}>")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that an earlier document has too.

    Words lie between ASCII white space and are compared unchanged; runs are judged on the
    texts as given, and an earlier document is one with a smaller ``doc_id``. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns per row ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space. NULL and empty
    texts have no words. A row without ``doc_id`` loses nothing and is earlier than none; rows
    with equal ``doc_id`` lose nothing to each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    # Both uses compute the pieces anew, which costs less than keeping all their words on disk.
    pieces = _pieces(docs.where("doc_id is not null"), window)
    # A hot anchor's windows are their own anchors: copies are combined before they are sent on.
    # The other anchors are rare enough to be sent as they are, once.
    alone = F.col("anchor") == F.col("content")
    first = F.min("first").alias("first"), F.first("words").alias("words")
    rows = pieces.select("anchor", "content", F.col("doc_id").alias("first"), "words")
    combined = rows.where(alone).groupBy("anchor", "content").agg(*first)
    contents = rows.where(~alone).union(combined).repartition("anchor").groupBy("anchor", "content").agg(*first)
    # Equal contents have equal anchors.
    found = pieces.drop("words", "anchor").join(_earliest(contents, window).drop("anchor"), "content")
    hits = found.select(
        "doc_id",
        "text_key",
        F.transform(
            F.filter(F.transform("earliest", lambda x, i: F.when(x < F.col("doc_id"), i)), lambda i: i.isNotNull()),
            lambda i: (i + F.col("start")).cast("int"),
        ).alias("windows"),
    ).where("size(windows) > 0")
    repeated = hits.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("windows")).alias("windows"))

    def cut(batch):
        for rows, words in text_blocks(batch.column("text")):
            text = words.data.tobytes()
            windows = batch.column("windows")[rows].to_pylist()
            kept, removed = [], []
            for i, found in enumerate(windows):
                a, b = words.bounds[i], words.bounds[i + 1]
                change = np.zeros(b - a + 1, np.int64)
                if found:
                    found = np.unique(found)
                    change[found] += 1
                    change[found + window] -= 1
                left = a + np.flatnonzero(np.cumsum(change)[:-1] == 0)
                removed.append(b - a - len(left))
                kept.append(b" ".join([text[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
            yield {
                "doc_id": batch.column("doc_id")[rows],
                "n_words": words.counts,
                "n_removed": removed,
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }

    joined = docs.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "windows")
    return map_batches(joined, cut, f"doc_id {type_of(docs, 'doc_id')}, n_words bigint, n_removed bigint, kept string")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word runs of earlier ones."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
