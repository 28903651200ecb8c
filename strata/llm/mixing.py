"""Mix documents to target domain weights, with domains known only as probabilities."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import labelled_sample
from strata.llm.tables import map_batches, stored, type_of
from strata.llm.words import Words, text_blocks, words_of

#: Labelled documents that the classifier is fitted on.
SAMPLE_DOCS = 20_000
#: Words share this many weights per domain, by hash.
BUCKETS = 1 << 16
#: The fit ends when each domain's tokens are this close to its target, as a share of it.
TOLERANCE = 1e-3
#: Newton steps after which a target counts as out of reach.
NEWTON_STEPS = 20


#: Keeps weights finite where the labels can be told without error.
PENALTY = 1e-3
_CAPITALS, _SIGNS = np.zeros(256, bool), np.zeros(256, bool)
_CAPITALS[65:91] = True
_SIGNS[list(string.punctuation.encode())] = True


class DomainModel(NamedTuple):
    """Log weight per word bucket and domain; centre and spread of a text's traits; weights of the traits per domain."""

    words: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    traits: np.ndarray


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64) % BUCKETS


def _means(weights: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean weight of the words of each text (0 without words)."""
    sums = np.zeros((len(hashes) + 1, weights.shape[1]))
    np.cumsum(weights[_buckets(hashes)], axis=0, out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))[:, None]


def _form(words: Words) -> np.ndarray:
    """How each text is written: its shares of capitals, of other signs and of different words, and its length."""
    sums = [np.concatenate([[0], np.cumsum(table[words.data])])[words.texts] for table in (_CAPITALS, _SIGNS)]
    capitals, signs = (np.diff(x) / np.maximum(1, np.diff(words.texts)) for x in sums)
    owner = words.owners()
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    length = np.log1p(words.counts)
    # Long texts repeat more words, so this is the share that the logarithms have.
    different = np.log1p(np.bincount(owner[order][new], minlength=len(length))) / np.maximum(length, 1)
    return np.column_stack([capitals, np.sqrt(signs), different, different**2, length])


def _posteriors(model: DomainModel, means: np.ndarray, form: np.ndarray) -> np.ndarray:
    traits = (np.column_stack([means, form]) - model.centre) / model.spread
    # Texts without words are taken as average ones.
    traits[form[:, -1] == 0] = 0
    score = np.column_stack([traits, np.ones(len(traits))]) @ model.traits
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _trait_weights(traits: np.ndarray, labels: np.ndarray, domains: int) -> np.ndarray:
    """Multinomial logistic regression by Newton's method; the last trait is 1 for every text."""
    size = traits.shape[1]
    weights = np.zeros((size, domains))
    wanted = np.eye(domains)[labels]
    penalty = np.full(size * domains, PENALTY * len(traits))
    penalty[(size - 1) * domains :] = 1e-6 * len(traits)
    for _ in range(30):
        score = np.exp((found := traits @ weights) - found.max(axis=1, keepdims=True))
        chance = score / score.sum(axis=1, keepdims=True)
        slope = (traits.T @ (wanted - chance)).ravel() - penalty * weights.ravel()
        bend = np.zeros((size, domains, size, domains))
        for a in range(domains):
            for b in range(domains):
                bend[:, a, :, b] = (traits * (chance[:, a] * ((a == b) - chance[:, b]))[:, None]).T @ traits
        step = np.linalg.solve(bend.reshape(len(slope), -1) + np.diag(penalty), slope)
        weights += np.clip(step, -3, 3).reshape(weights.shape)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_domains(docs: DataFrame, labels: DataFrame, domains: int) -> DomainModel:
    """A classifier of texts from at most ``SAMPLE_DOCS`` labelled documents.

    ``labels`` has ``doc_id`` and ``domain`` (0 to ``domains`` - 1). A text's traits are the mean log
    weight of its words in each domain, and how it is written; logistic regression weighs them. For that,
    each half of the sample is judged by the words of the other.
    """
    sample = labelled_sample(docs, labels, "domain", SAMPLE_DOCS).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))

    def count(batch):
        group = (2 * batch.column("label").to_numpy(zero_copy_only=False) + batch.column("half").to_numpy(zero_copy_only=False)).astype(np.int64)
        total = np.zeros(2 * domains * BUCKETS, np.int64)
        for rows, words in text_blocks(batch.column("text"), fold_case=True):
            total += np.bincount(group[rows][words.owners()] * BUCKETS + _buckets(words.hashes), minlength=len(total))
        at = np.flatnonzero(total)
        yield {"place": at, "n": total[at]}

    # At most 2 * domains * BUCKETS rows, whatever the sample.
    counts = map_batches(sample, count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(2 * domains * BUCKETS)
    table[counts["place"].to_numpy(np.int64)] = counts["n"]
    table = table.reshape(domains, 2, BUCKETS)

    def log_weights(counts: np.ndarray) -> np.ndarray:
        smooth = counts + 0.5
        return np.log(smooth / smooth.sum(axis=1, keepdims=True)).T

    crossed = [log_weights(table[:, 1]), log_weights(table[:, 0])]

    def measure(batch):
        for rows, words in text_blocks(batch.column("text"), fold_case=True):
            half = batch.column("half")[rows].to_numpy(zero_copy_only=False)[:, None]
            means = np.where(half == 0, _means(crossed[0], words.hashes, words.bounds), _means(crossed[1], words.hashes, words.bounds))
            traits = np.column_stack([means, _form(words)])
            yield {"label": batch.column("label")[rows], "traits": pa.array(list(traits), pa.list_(pa.float64()))}

    measured = map_batches(sample, measure, "label bigint, traits array<double>").toPandas()
    words = log_weights(table.sum(axis=1))
    if not len(measured):
        size = domains + len(_form(words_of(np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0])
        return DomainModel(words, np.zeros(size), np.ones(size), np.zeros((size + 1, domains)))
    traits = np.stack(measured["traits"])
    centre, spread = traits.mean(axis=0), np.maximum(traits.std(axis=0), 1e-9)
    scaled = np.column_stack([(traits - centre) / spread, np.ones(len(traits))])
    return DomainModel(words, centre, spread, _trait_weights(scaled, measured["label"].to_numpy(np.int64), domains))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` (words) and ``domains``, a probability each."""

    def step(batch):
        for rows, words in text_blocks(batch.column("text"), fold_case=True):
            found = _posteriors(model, _means(model.words, words.hashes, words.bounds), _form(words))
            bounds = np.arange(len(found) + 1) * found.shape[1]
            yield {
                "doc_id": batch.column("doc_id")[rows],
                "n_tokens": words.counts,
                "domains": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.ravel())),
            }

    return map_batches(docs.select("doc_id", "text"), step, f"doc_id {type_of(docs, 'doc_id')}, n_tokens bigint, domains array<double>")


def _rate(history: list[np.ndarray], least: float = 0.0) -> Column:
    """A document's rate after the steps so far: each moves it against its domains' surplus, not below ``least``."""
    if not history:
        return F.lit(1.0)
    steps = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in history])
    domains = F.col("domains")

    def move(rate: Column, step: Column) -> Column:
        surplus = sum((domains[k] * step[k] for k in range(1, len(history[0]))), domains[0] * step[0])
        return F.greatest(F.lit(least), rate - surplus)

    return F.aggregate(steps, F.lit(1.0), move)


def fit_rates(posteriors: DataFrame, shares: list[float], tokens: float | None = None, keep_all: bool = False) -> DataFrame:
    """``posteriors`` with ``rate``: how often each document is to be used on average.

    ``shares`` are the domains' parts of the mix and ``tokens`` its size. Without a size, the mix
    is the smallest in which no domain has fewer tokens than now, so that documents are repeated
    rather than lost. Rates are found by projected gradient steps on the squared distance between
    the domains' expected tokens and their targets. Each step adds up one row per task and
    domain; a document's rate follows from its posteriors and the steps, so no rates are stored.

    With ``keep_all`` no rate is below 1. Documents of unsure domain then bring tokens of every
    domain that no other document can make up for, so without a size the mix grows until the
    weights are met: Newton's method finds the smallest changes of rates that do so.

    Targets out of reach, such as those of a domain that no document belongs to, are met as
    closely as rates allow.
    """
    goal = np.array(shares, float) / sum(shares)
    domains = range(len(goal))

    def total(weight: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.col("n_tokens") * F.col("domains")[k] * weight), F.lit(0.0)) for k in domains]

    together = [x for k in domains for x in total(F.col("domains")[k])]
    first = np.array(posteriors.agg(*total(F.lit(1.0)), *together).first(), float)
    now, gram = first[: len(goal)], first[len(goal) :].reshape(len(goal), -1)
    if not now.sum():
        return posteriors.withColumn("rate", F.lit(1.0))
    wanted = goal * (tokens if tokens is not None else max(now[goal > 0] / goal[goal > 0]))
    # Distances are measured in the units in which the documents' domains are uncorrelated. A
    # step of length 1 then never overshoots, and is exact as long as no rate would turn negative.
    ridge = 1e-9 * np.trace(gram) * np.eye(len(goal))
    unit = np.linalg.inv(gram + ridge)
    least = float(keep_all)
    history: list[np.ndarray] = []
    if keep_all and tokens is None:
        step, sums = np.zeros(len(goal)), now
        for _ in range(NEWTON_STEPS):
            if np.abs(sums - goal * sums.sum()).max() <= TOLERANCE * sums.sum():
                history, now, wanted = [step], sums, goal * sums.sum()
                break
            # Only documents above the least rate respond to a change of the step.
            system = np.block([[gram + ridge, -goal[:, None]], [goal[None], np.zeros((1, 1))]])
            step = step + np.linalg.solve(system, np.append(sums, 0.0))[:-1]
            rate = _rate([step], least)
            moving = [x for k in domains for x in total(F.col("domains")[k] * (rate > least).cast("double"))]
            found = np.array(posteriors.agg(*total(rate), *moving).first(), float)
            sums, gram = found[: len(goal)], found[len(goal) :].reshape(len(goal), -1)
    before = np.full(len(goal), np.inf)
    while np.abs(now - wanted).max() > TOLERANCE * wanted.max() and np.abs(now - before).max() > 1e-2 * TOLERANCE * wanted.max():
        history.append(unit @ (now - wanted))
        before, now = now, np.array(posteriors.agg(*total(_rate(history, least))).first(), float)
    return posteriors.withColumn("rate", _rate(history, least))


def copies(rate: Column, *key: Column) -> Column:
    """Whole copies that come to ``rate`` on average; ``key`` decides the last one by its hash."""
    chance = F.pmod(F.xxhash64(*key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_documents(docs: DataFrame, labels: DataFrame, shares: list[float], tokens: float | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``domains``, ``rate`` and ``copies``.

    ``labels`` gives some documents a ``domain``, a number below ``len(shares)``; a classifier
    finds the others'. Only ``doc_id`` and ``text`` of ``docs`` are read. Texts without words
    have the probabilities of an average text.
    """
    model = fit_domains(docs, labels, len(shares))
    rated = fit_rates(stored(domain_posteriors(docs, model), "posteriors"), shares, tokens)
    return rated.withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def quality_domains(labels: DataFrame) -> DataFrame:
    """Domains from quality labels: 0 good, 1 poor."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("domain"))


def run_quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 88 % good and 12 % poor text, repeating text rather than losing tokens of either."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = quality_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mix_documents(docs, labels, [0.88, 0.12])
