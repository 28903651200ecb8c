"""Find benchmark items in training documents: a ranked index of the items, queried by passages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, type_of
from strata.llm.words import Words, run_hashes, text_blocks, words_of

#: BM25's saturation and length weights.
K1, B = 1.2, 0.75
#: Items of one index. More items make several indexes, and documents are read for each.
INDEX_ITEMS = 20_000
#: Blocks of items with a common upper bound per word.
BLOCKS = 64
#: A passage is looked into when it scores this share of an item's score with itself.
LEAST_SCORE = 0.5
#: Words of the runs that overlap is measured in.
RUN = 3


class ItemIndex(NamedTuple):
    """Postings by word (``bounds`` into ``items`` and ``weights``) and bounds per block of items.

    Weights are BM25 weights as shares of the item's score with its own text.
    """

    words: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    tops: np.ndarray
    block: int
    longest: int
    parts: list[tuple[np.ndarray, np.ndarray]]


def _joined(text: str) -> Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return words_of(data, np.array([0, len(data)]), fold_case=True, at_marks=True)


def build_index(items: list[tuple[str, str]]) -> ItemIndex:
    """Index items given as question and answer."""
    parts = [(_joined(question).hashes, _joined(answer).hashes) for question, answer in items]
    sizes = np.array([len(a) + len(b) for a, b in parts])
    owner = np.repeat(np.arange(len(parts)), sizes)
    hashes = np.concatenate([np.zeros(0, np.uint64), *[x for pair in parts for x in pair]])
    words, at = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(at * len(parts) + owner, return_counts=True)
    word, item = pairs // max(1, len(parts)), pairs % max(1, len(parts))
    found_in = np.bincount(word, minlength=len(words))
    rarity = np.log(1 + (len(parts) - found_in + 0.5) / (found_in + 0.5))
    mean = max(1.0, sizes.mean()) if len(sizes) else 1.0
    weights = rarity[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[item] / mean))
    weights = weights / np.bincount(item, weights, len(parts))[item]
    block = max(1, -(-len(parts) // BLOCKS))
    tops = np.zeros((len(words), -(-len(parts) // block)), np.float32)
    np.maximum.at(tops, (word, item // block), weights)
    bounds = np.concatenate([[0], np.cumsum(found_in)])
    return ItemIndex(words, bounds, item, weights, tops, block, max(1, sizes.max(initial=1)), parts)


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of a part's words that lie in runs which the passage has too; 1 for an empty part."""
    n = min(RUN, len(part))
    if not n or len(passage) < n:
        return float(not n)
    own, other = (np.arange(len(x) - n + 1) for x in (part, passage))
    shared = np.isin(run_hashes(part, own, own + n), run_hashes(passage, other, other + n))
    covered = np.zeros(len(part), bool)
    for i in range(n):
        covered[own[shared] + i] = True
    return float(covered.mean())


def search(index: ItemIndex, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, first word, last word, item, score) of each passage that scores at least ``LEAST_SCORE``.

    Passages are two neighbouring pieces of a text, each as long as the longest item, so every
    item lies whole in one. A block of items is skipped for a passage if its words' upper bounds
    don't add up to the least score.
    """
    at = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
    hits = np.flatnonzero(index.words[at] == words.hashes)
    if not len(hits):
        return
    counts = words.counts
    pieces = np.maximum(1, -(-counts // index.longest))
    starts = np.concatenate([[0], np.cumsum(pieces)])
    owner = np.searchsorted(words.bounds, hits, side="right") - 1
    piece = starts[owner] + (hits - words.bounds[owner]) // index.longest
    # Each word of a piece counts once.
    pairs = np.unique(piece * len(index.words) + at[hits])
    piece, term = pairs // len(index.words), pairs % len(index.words)
    cuts = np.searchsorted(piece, np.arange(starts[-1] + 1))
    filled = np.flatnonzero(np.diff(cuts))
    tops = np.zeros((starts[-1] + 1, index.tops.shape[1]), np.float32)
    tops[filled] = np.add.reduceat(index.tops[term], cuts[filled], axis=0)
    final = np.zeros(starts[-1], bool)
    final[starts[1:] - 1] = True
    tops[:-1][~final] += tops[1:][~final]
    for passage in np.flatnonzero((tops[:-1] >= LEAST_SCORE - 1e-4).any(axis=1)):
        end = passage + (1 if final[passage] else 2)
        terms = np.unique(term[cuts[passage] : cuts[end]])
        postings = np.concatenate([np.arange(index.bounds[t], index.bounds[t + 1]) for t in terms])
        likely = tops[passage, index.items[postings] // index.block] >= LEAST_SCORE - 1e-4
        postings = postings[likely]
        scores = np.bincount(index.items[postings], index.weights[postings])
        text = np.searchsorted(starts, passage, side="right") - 1
        first = words.bounds[text] + (passage - starts[text]) * index.longest
        last = min(first + 2 * index.longest, words.bounds[text + 1])
        for item in np.flatnonzero(scores >= LEAST_SCORE):
            yield text, first, last, item, scores[item]


def find_leaks(docs: DataFrame, items: DataFrame, least_question: float = 0.6, least_answer: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``score``, and the share of
    the item's ``question`` and ``answer`` found in the best passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. Every passage of every text is a query
    against the index of the items; those above the least score are verified by runs of
    ``RUN`` words; an empty answer counts as found. Letter case and ASCII punctuation don't count. Items and documents without words match
    nothing. Each index is bounded by ``INDEX_ITEMS``; larger benchmarks take several.
    """
    schema = f"doc_id {type_of(docs, 'doc_id')}, item_id {type_of(items, 'item_id')}, score double, question double, answer double"
    rows = items.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))).toLocalIterator()
    found, held = None, []

    def with_index(chosen: list) -> DataFrame:
        names = [x[0] for x in chosen]
        shared = docs.sparkSession.sparkContext.broadcast(build_index([(x[1], x[2]) for x in chosen]))

        def step(batch):
            index = shared.value
            for place, words in text_blocks(batch.column("text"), fold_case=True, at_marks=True):
                best: dict = {}
                for text, first, last, item, score in search(index, words):
                    question, answer = (overlap(part, words.hashes[first:last]) for part in index.parts[item])
                    if question >= least_question and answer >= least_answer:
                        best[text, item] = max(best.get((text, item), (0, 0, 0)), (float(score), question, answer))
                if best:
                    ids = batch.column("doc_id")[place].take([int(text) for text, _ in best])
                    score, question, answer = zip(*best.values(), strict=True)
                    yield {"doc_id": ids, "item_id": [names[i] for _, i in best], "score": score, "question": question, "answer": answer}

        return map_batches(docs.select("doc_id", "text"), step, schema)

    for row in rows:
        if _joined(row[1] + row[2]).hashes.size:
            held.append(row)
        if len(held) == INDEX_ITEMS:
            found, held = with_index(held) if found is None else found.unionByName(with_index(held)), []
    if held:
        found = with_index(held) if found is None else found.unionByName(with_index(held))
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of a benchmark with one ``text`` per item.

    The text doesn't tell where an answer starts, so all of it is the question: a document that
    leaves out the last sentence still holds the item.
    """
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the items."""
    items = benchmark_items(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), items)
