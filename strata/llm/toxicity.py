"""Toxicity of documents: a conditional random field tags offending words in every text.

Only documents are labelled, so the words' labels come from them: a word that occurs in toxic
documents far more often than in others is offending there. The field learns from these
labelled words and their neighbours; a document's score comes from its words' marginals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import labelled_sample
from strata.llm.span_model import NONE, OTHER, SpanModel, fit, marginals
from strata.llm.tables import map_batches, type_of
from strata.llm.words import Words, text_blocks

#: Labelled documents and stretches of words that the model is fitted on, and words with a weight of their own.
SAMPLE_DOCS, SAMPLE_STRETCHES, SAMPLE_WORDS = 20_000, 4_000, 2_000
#: Words around a weighted word that can still feel it.
REACH = 16
#: Cells of the tables that forward-backward runs on at a time.
CELLS = 1 << 20


class ToxicityModel(NamedTuple):
    """Sorted hashes of the weighted words (codes 1, 2, ...), the field, and the document score's weights."""

    hashes: np.ndarray
    spans: SpanModel
    document: np.ndarray


def word_codes(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The code of each word: its place in ``known`` from 1, or 0."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, OTHER)


def stretches(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, first and last word (exclusive) of the parts within reach of a weighted word."""
    hits = np.flatnonzero(codes)
    owner = np.searchsorted(bounds, hits, side="right") - 1
    first, last = np.maximum(hits - REACH, bounds[owner]), np.minimum(hits + REACH + 1, bounds[owner + 1])
    new = np.ones(len(hits), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (first[1:] > last[:-1])
    begin = np.flatnonzero(new)
    return owner[begin], first[begin], last[np.append(begin[1:], len(hits)) - 1] if len(hits) else last


def padded(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Stretches of codes as rows of equal length."""
    at = first[:, None] + np.arange((last - first).max())
    return np.where(at < last[:, None], codes[np.minimum(at, len(codes) - 1)], NONE)


def word_marginals(model: SpanModel, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Probability of offence for each word; 0 outside the stretches, where no word has a weight."""
    result = np.zeros(len(codes))
    order = np.argsort(last - first, kind="stable")
    while len(order):
        # The longest rows last, so that few cells are padding.
        sizes = (last - first)[order]
        take = max(1, int(np.searchsorted(sizes * np.arange(1, len(order) + 1), CELLS, side="right")))
        rows, order = order[:take], order[take:]
        table = padded(codes, first[rows], last[rows])
        node, _ = marginals(model, table)
        at = first[rows][:, None] + np.arange(table.shape[1])
        real = table != NONE
        result[at[real]] = node[real]
    return result


def _features(offence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: 1, the largest marginal of its words and the logarithm of 1 + their sum."""
    sums = np.concatenate([[0.0], np.cumsum(offence)])
    filled = np.flatnonzero(np.diff(bounds))
    top = np.zeros(len(bounds) - 1)
    if len(filled):
        top[filled] = np.maximum.reduceat(offence, bounds[filled])
    return np.column_stack([np.ones(len(top)), top, np.log1p(np.maximum(0, sums[bounds[1:]] - sums[bounds[:-1]]))])


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words that tell toxic documents, at most ``SAMPLE_WORDS``.

    A word counts once for each word that it follows, so the words of a passage that was copied
    many times don't look like evidence. Chance must be unlikely even among a million words.
    """
    totals = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, docs = totals[0] or 0, totals[1]
    if not 0 < toxic < docs:
        return np.zeros(0, np.uint64)

    def in_documents(words: Words, label: np.ndarray) -> np.ndarray:
        owner = words.owners()
        order = np.lexsort((owner, words.hashes))
        found, owner = words.hashes[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        return np.column_stack([found[new], np.zeros(new.sum(), np.uint64), label[owner[new]]])

    def after_words(words: Words, label: np.ndarray) -> np.ndarray:
        kept = np.flatnonzero(word_codes(words.hashes, frequent))
        before = np.where(kept > 0, words.hashes[kept - 1], np.uint64(0)) if len(kept) else np.zeros(0, np.uint64)
        return np.column_stack([words.hashes[kept], before, label[words.owners()[kept]]])

    def counts(rows_of) -> DataFrame:
        def step(batch):
            label = (batch.column("label").to_numpy(zero_copy_only=False) > 0).astype(np.uint64)
            for rows, words in text_blocks(batch.column("text"), fold_case=True, at_marks=True):
                kinds, n = np.unique(rows_of(words, label[rows]), axis=0, return_counts=True)
                kinds = np.ascontiguousarray(kinds.T).view(np.int64)
                yield {"word": kinds[0], "before": kinds[1], "toxic": kinds[2], "n": n}

        return map_batches(sample, step, "word bigint, before bigint, toxic bigint, n bigint")

    def telling(counts: DataFrame, most: int) -> np.ndarray:
        """Words of which at least half the evidence is toxic, those with the clearest first."""
        share, base = F.col("bad") / F.col("n"), toxic / docs
        rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
        evidence = F.col("n") * (share * F.log(share / base) + rest)
        found = counts.where("2 * bad >= n").where(share > base).select("word", evidence.alias("evidence"))
        chosen = found.where(F.col("evidence") > np.log(1e6)).orderBy(F.desc("evidence"), "word").limit(most).toPandas()
        return np.sort(chosen["word"].to_numpy(np.int64).view(np.uint64))

    by_document = counts(in_documents).groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.col("toxic") * F.col("n")).alias("bad"))
    frequent = telling(by_document, 10 * SAMPLE_WORDS)
    places = counts(after_words).groupBy("word", "before").agg(F.max("toxic").alias("toxic"))
    return telling(places.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")), SAMPLE_WORDS)


def _document_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    weights, penalty = np.zeros(features.shape[1]), np.diag([1e-6, 1e-1, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((features.T * np.maximum(p * (1 - p), 1e-9)) @ features + penalty, slope)
        weights = weights + np.clip(step, -5, 5)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_DOCS`` of the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    Without labels of both kinds every document gets the score of the labels' mean, or 0.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS)
    known = _telling_words(sample)

    def parts(batch):
        toxic = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        for rows, words in text_blocks(batch.column("text"), fold_case=True, at_marks=True):
            codes = word_codes(words.hashes, known)
            owner, first, last = stretches(codes, words.bounds)
            last = np.minimum(last, first + 4 * REACH)
            yield {"toxic": toxic[rows][owner], "codes": pa.array([codes[a:b] for a, b in zip(first, last, strict=True)], pa.list_(pa.int64()))}

    found = map_batches(sample, parts, "toxic bigint, codes array<bigint>").orderBy(F.xxhash64("codes", "toxic")).limit(SAMPLE_STRETCHES).toPandas()
    spans = SpanModel(np.full(1, -30.0), np.zeros((2, 2)))
    if len(found):
        sizes = found["codes"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        table = padded(np.concatenate(found["codes"].to_list()), ends - sizes, ends)
        spans = fit(table, ((table > OTHER) & (found["toxic"].to_numpy()[:, None] > 0)).astype(np.int64), len(known) + 1)

    def measure(batch):
        for rows, words in text_blocks(batch.column("text"), fold_case=True, at_marks=True):
            _, features = _tagged(words, known, spans)
            yield {"label": batch.column("label")[rows], "top": features[:, 1], "sum": features[:, 2]}

    # Two numbers for each document of the sample.
    measured = map_batches(sample, measure, "label double, top double, sum double").toPandas().to_numpy()
    if not len(measured):
        return ToxicityModel(known, spans, np.array([-30.0, 0.0, 0.0]))
    features = np.column_stack([np.ones(len(measured)), measured[:, 1:]])
    return ToxicityModel(known, spans, _document_weights(features, np.minimum(measured[:, 0], 1)))


def _tagged(words: Words, known: np.ndarray, spans: SpanModel) -> tuple[np.ndarray, np.ndarray]:
    codes = word_codes(words.hashes, known)
    _, first, last = stretches(codes, words.bounds)
    offence = word_marginals(spans, codes, first, last) if len(first) else np.zeros(len(codes))
    return offence, _features(offence, words.bounds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``spans``.

    Only ``text`` is read. Each span (``start``, ``length`` in characters, ``probability``) is a
    run of words that are more likely offending than not. NULL and empty texts have no spans and
    the score of a text without offending words.
    """

    def step(batch):
        for rows, words in text_blocks(batch.column("text"), fold_case=True, at_marks=True):
            offence, features = _tagged(words, model.hashes, model.spans)
            score = 1 / (1 + np.exp(-np.clip(features @ model.document, -30, 30)))
            spans: list[list] = [[] for _ in score]
            hits = np.flatnonzero(offence >= 0.5)
            if len(hits):
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                owner = np.searchsorted(words.bounds, hits, side="right") - 1
                cut = np.flatnonzero((np.diff(hits) > 1) | (np.diff(owner) > 0)) + 1
                for run, text in zip(np.split(hits, cut), owner[np.concatenate([[0], cut])], strict=True):
                    start, end = characters[words.starts[run[0]]], characters[words.ends[run[-1]]]
                    begin = characters[words.texts[text]]
                    spans[text].append({"start": int(start - begin), "length": int(end - start), "probability": float(offence[run].max())})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("probability", pa.float64())]))
            yield {"doc_id": batch.column("doc_id")[rows], "score": score, "spans": pa.array(spans, kind)}

    return map_batches(
        docs.select("doc_id", "text"),
        step,
        f"doc_id {type_of(docs, 'doc_id')}, score double, spans array<struct<start: bigint, length: bigint, probability: double>>",
    )


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of every fifth one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
