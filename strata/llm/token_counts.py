"""Token counts under a unigram vocabulary, from scores shared by words with equal beginnings."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, stored, type_of
from strata.llm.vocabulary import WordMemory

#: Texts whose words are looked up together.
TEXTS_AT_A_TIME = 2_000
#: Rounds in which scores are fitted.
ROUNDS = 4
#: Tokens that the rank file's own frequencies count for when scores are fitted.
PRIOR_TOKENS = 1_000


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Scores of the tokens in a rank file (base64 token and rank per line).

    Ranks follow frequency, so a token's probability is taken by Zipf's law: in proportion
    to ``1 / (rank + 1)``.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def with_beginnings(scores: dict[bytes, float]) -> dict[bytes, float | None]:
    """``scores`` with every beginning of a token, which has no score unless it is a token itself."""
    return dict.fromkeys(token[:end] for token in scores for end in range(1, len(token))) | scores


def counts_by_trie(words: Iterable[bytes], known: dict[bytes, float | None]) -> dict[bytes, int]:
    """Number of tokens in the likeliest segmentation of each distinct word.

    ``known`` has the tokens' scores, from ``with_beginnings``. Sorted words are the depth-first order of
    their trie. The walk keeps the open branch alone: for each of its nodes the best score of the
    bytes so far, the tokens used, and the places where a token that may go on has begun. A
    word begins at the deepest node that it shares with the word before it. Of segmentations
    with equal scores, the one with fewer tokens counts.
    """
    best, used, begun = [0.0], [0], [[]]
    found, before = {}, b""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        for branch in (best, used, begun):
            del branch[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, fewest, open_at = -math.inf, 0, []
            for start in (*begun[-1], end - 1):
                span = word[start:end]
                if span in known:
                    open_at.append(start)
                    score = known[span]
                    if score is not None:
                        score += best[start]
                        if score > top or (score == top and used[start] < fewest):
                            top, fewest = score, used[start]
            best.append(top)
            used.append(fewest + 1)
            begun.append(open_at)
        if best[-1] == -math.inf:
            raise ValueError(f"no tokens cover {word!r}: the vocabulary must hold every single byte")
        found[word] = used[-1]
        before = word
    return found


class TokenTrie(NamedTuple):
    """The trie of all tokens: ``child`` of each node by the next byte (0 if no token goes on so), and the place of the ``token`` that ends there, or -1."""

    child: np.ndarray
    token: np.ndarray


def trie_nodes(tokens: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each node of the trie: the node before it, the byte that leads to it, and its token's place or -1."""
    nodes, before, byte, places = {b"": 0}, [0], [0], [-1]
    for place, token in enumerate(tokens):
        node = 0
        for end in range(1, len(token) + 1):
            parent, node = node, nodes.setdefault(token[:end], len(nodes))
            if node == len(before):
                before.append(parent)
                byte.append(token[end - 1])
                places.append(-1)
        places[node] = place
    return np.array(before, np.int32), np.array(byte, np.uint8), np.array(places, np.int32)


def token_trie(before: np.ndarray, byte: np.ndarray, token: np.ndarray) -> TokenTrie:
    """The trie from its :func:`trie_nodes`, which are far smaller."""
    child = np.zeros((len(before), 256), np.int32)
    child[before[1:], byte[1:]] = np.arange(1, len(before))
    return TokenTrie(child, token)


def expected_by_place(words: Sequence[bytes], times: np.ndarray, trie: TokenTrie, scores: np.ndarray) -> tuple[np.ndarray, float]:
    """How often each token is expected in ``words``, which occur ``times``, and the log likelihood of these.

    All segmentations of a word count, each by its probability. All words advance together, byte by byte.
    ``scores`` has the tokens' log probabilities.
    """
    if not len(words):
        return np.zeros(len(scores)), 0.0
    data = np.frombuffer(b"".join(words), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(word) for word in words], dtype=np.int64)])
    word = np.repeat(np.arange(len(words)), np.diff(bounds))
    if (trie.token[trie.child[0, data]] < 0).any():
        raise ValueError("the vocabulary must hold every single byte")
    # Where each token occurs: its first byte, its length and its place.
    begun, node, length, spans = np.arange(len(data)), np.zeros(len(data), np.int32), 0, []
    while len(begun):
        node = trie.child[node, data[begun + length]]
        length += 1
        whole = trie.token[node] >= 0
        spans.append((begun[whole], np.full(whole.sum(), length), trie.token[node[whole]]))
        on = (node > 0) & (begun + length < bounds[word[begun] + 1])
        begun, node = begun[on], node[on]
    first, size, token = map(np.concatenate, zip(*spans, strict=True))
    # A word of n bytes has n + 1 cuts.
    start = first + word[first]
    depth = first - bounds[word[first]] + size
    order = np.argsort(depth * (len(data) + len(words)) + start + size)
    start, end, depth, token = start[order], (start + size)[order], depth[order], token[order]
    groups = np.flatnonzero(np.diff(end, prepend=-1))
    steps = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
    reached, share = np.zeros(len(data) + len(words)), np.zeros(len(end))
    for low, high in pairwise(steps):
        at = groups[slice(*np.searchsorted(groups, (low, high)))] - low
        through = reached[start[low:high]] + scores[token[low:high]]
        best = np.maximum.reduceat(through, at)
        weight = np.exp(through - np.repeat(best, np.diff(at, append=high - low)))
        total = np.add.reduceat(weight, at)
        reached[end[low:high][at]] = best + np.log(total)
        share[low:high] = weight / np.repeat(total, np.diff(at, append=high - low))
    last = bounds[1:] + np.arange(len(words))
    cuts = np.zeros(len(reached))
    cuts[last] = times
    for low, high in reversed(list(pairwise(steps))):
        share[low:high] *= cuts[end[low:high]]
        # Tokens that end at the same depth begin at different cuts.
        cuts[start[low:high]] += share[low:high]
    return np.bincount(token, share, minlength=len(scores)), float(times @ reached[last])


def expected_tokens(words: dict[bytes, int], scores: dict[bytes, float]) -> tuple[dict[bytes, float], float]:
    """:func:`expected_by_place` with tokens by name; those that cannot occur are left out."""
    found, likelihood = expected_by_place(list(words), np.array(list(words.values()), float), token_trie(*trie_nodes(scores)), np.array(list(scores.values())))
    return {token: n for token, n in zip(scores, found.tolist(), strict=True) if n}, likelihood


@lru_cache(maxsize=1)
def _trie(nodes: Broadcast) -> TokenTrie:
    return token_trie(*nodes.value)


def fit_scores(docs: DataFrame, scores: dict[bytes, float], one_in: int = 1, rounds: int = ROUNDS) -> dict[bytes, float]:
    """``scores`` fitted to the texts of ``docs`` by expectation maximisation.

    All texts take part, each distinct word once with its count; with ``one_in``, one text in so many, chosen by
    its hash. Each round brings one number per token to the driver. The given scores weigh as much as
    ``PRIOR_TOKENS`` tokens, so that no token becomes impossible; without any text they stay as they are.
    """
    word = F.explode(F.split("text", " ")).alias("word")
    chosen = docs.where((F.length("text") > 0) & (F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0))
    words = stored(chosen.select(word).groupBy("word").count(), "counted-words")
    context = docs.sparkSession.sparkContext
    nodes = context.broadcast(trie_nodes(scores))
    prior = PRIOR_TOKENS * np.exp(np.array(list(scores.values())))
    fitted = np.array(list(scores.values()))
    for _ in range(rounds):
        known = context.broadcast(fitted)

        def expect(batch):
            spaced = [b" " + word.encode() for word in batch.column("word").to_pylist()]
            found, _ = expected_by_place(spaced, batch.column("count").to_numpy().astype(float), _trie(nodes), known.value)
            places = np.flatnonzero(found)
            yield {"place": places, "expected": found[places]}

        rows = map_batches(words, expect, "place bigint, expected double", _trie.cache_clear).groupBy("place").agg(F.sum("expected")).collect()
        expected = np.zeros(len(prior))
        for place, n in rows:
            expected[place] = n
        fitted = np.log(expected + prior) - math.log(expected.sum() + PRIOR_TOKENS)
    return dict(zip(scores, fitted.tolist(), strict=True))


@lru_cache(maxsize=1)
def _memory(scores: Broadcast) -> WordMemory:
    known = with_beginnings(scores.value)

    def compute(words: list[bytes]) -> Iterator[int]:
        counts = counts_by_trie((b" " + word for word in words), known)
        return (counts[b" " + word] for word in words)

    return WordMemory(compute)


def count_tokens(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_tokens`` under the vocabulary with these log ``scores``.

    A text is cut before each space, and a space is set before its first word. NULL and empty
    texts have no tokens. Rows are counted where they are read, whatever other columns exist.
    """
    known = docs.sparkSession.sparkContext.broadcast(scores)

    def step(batch):
        memory = _memory(known)
        for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            rows = batch.slice(start, TEXTS_AT_A_TIME)
            texts = [text.encode().split(b" ") if text else [] for text in rows.column("text").to_pylist()]
            memory.learn(texts)
            yield {"doc_id": rows.column("doc_id"), "n_tokens": [sum(map(memory.__getitem__, words)) for words in texts]}

    return map_batches(docs.select("doc_id", "text"), step, f"doc_id {type_of(docs, 'doc_id')}, n_tokens bigint", lambda: _memory(known).forget())


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of the tokenizer folder, scored by how
    often the documents use each token."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(docs, fit_scores(docs, vocabulary))
