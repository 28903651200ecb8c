"""Operators on documents against brute force. The documents are made up and include odd rows."""

from __future__ import annotations

import base64
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.fingerprints import added, fingerprint, likeness, removed
from strata.llm.minhash import signatures
from strata.llm.near_duplicates import near_duplicates
from strata.llm.repeated_passages import remove_repeated_passages
from strata.llm.token_counts import count_tokens, counts_by_trie, expected_tokens, fit_scores
from strata.llm.token_files import PieceEncoder, read_token_index, write_token_files

SCHEMA = "doc_id long, text string, set_key string, words int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "a,b", "X"]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "ONE", "x" * 50_000, "same " * 3_000]
    base = [rng.choices(vocabulary, k=rng.randint(5, 120)) for _ in range(25)]
    for words in base:
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randint(0, len(copy) // 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += [" ".join(base[0] + base[1]), " ".join(base[2][:20] + base[3])]
    return [(i * 3, text) for i, text in enumerate(texts)] + [(None, "one"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "x", 1) for row in texts], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts):
    sets, parent = {}, {}
    for i, text in texts:
        if i is not None:
            words = (text or "").encode().lower().split()
            sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
            parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates(docs, length=2).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets
    }


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_similarity():
    a = np.arange(1, 1001, dtype=np.uint64)
    both = signatures(np.concatenate([a, a[200:]]), np.repeat([0, 1], [1000, 800]), 2, 128)
    assert abs((both[0] == both[1]).mean() - 0.8) < 0.12
    assert (signatures(a[:0], a[:0].astype(int), 1, 8) == both.dtype.type(2**64 - 1)).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}


def test_repeated_passages_match_brute_force(docs, texts):
    words = [(i, (text or "").encode().split()) for i, text in texts]
    first: dict = {}
    for i, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = []
    for i, w in words:
        gone = {j for k in range(len(w) - 12) if i is not None and first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    assert sum(x[2] for x in expected) > 1_000
    assert sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str) == sorted(expected, key=str)


def test_fingerprints_ignore_order_and_add_up(spark):
    row = spark.range(1).select(
        *[fingerprint(F.lit(t)).alias(n) for n, t in (("ab", "A b.\nC d.\n"), ("ba", "C d.\nA b.\n"), ("a", "A b.\n"), ("b", "C d.\n"), ("none", ""))]
    )
    checks = row.select(
        F.col("ab") == F.col("ba"), added(F.col("a"), F.col("b")) == F.col("ab"), removed(F.col("ab"), F.col("b")) == F.col("a"),
        F.col("a") != F.col("b"), fingerprint(F.lit(None).cast("string")) == F.col("none"), likeness(F.col("none"), F.col("none")) == 1,
        likeness(F.col("a"), F.col("none")) == 0,
    ).first()
    assert all(checks)


def test_likeness_follows_the_share_of_common_parts(spark):
    parts = [f"Part number {i}.\n" for i in range(200)]
    for common in (0, 100, 180):
        value = spark.range(1).select(
            likeness(fingerprint(F.lit("".join(parts[:100] * 2))), fingerprint(F.lit("".join(parts[:100] * 2)))).alias("same"),
            likeness(fingerprint(F.lit("".join(parts))), fingerprint(F.lit("".join(parts[:common] + [p.upper() for p in parts[common:]])))).alias("part"),
        ).first()
        assert value.same == 1 and abs(value.part - common / 200) < 0.3


def test_token_counts_match_segmentation_by_brute_force(spark, docs, texts, tmp_path):
    tokens = [bytes([i]) for i in range(256)] + [b" w", b"w1", b" w1", b"12", b" same", b"xx", b"xxxx"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(reversed(tokens))))
    from strata.llm.token_counts import read_vocabulary

    scores = read_vocabulary(str(path))

    def best(word: bytes) -> int:
        state = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            state.append(max((state[s][0] + scores[word[s:end]], state[s][1] - 1) for s in range(max(0, end - 8), end) if word[s:end] in scores))
        return -state[-1][1]

    short = [(i, t) for i, t in texts if len(t or "") < 5_000]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs.where("coalesce(length(text), 0) < 5000 and doc_id is not null"), scores).collect()}
    assert got == {i: sum(best(b" " + w) for w in t.encode().split(b" ")) if t else 0 for i, t in short if i is not None}
    assert counts_by_trie([], scores) == {}


def test_expected_tokens_match_all_segmentations():
    scores = {token: math.log(p) for token, p in {b"a": 0.3, b"b": 0.2, b"ab": 0.25, b"ba": 0.15, b"aba": 0.1}.items()}

    def ways(word):
        return [[]] if not word else [[t, *rest] for t in scores if word.startswith(t) for rest in ways(word[len(t):])]

    words, expected, likelihood = {b"a": 3, b"abab": 1, b"ababa": 2, b"b": 1}, Counter(), 0.0
    for word, n in words.items():
        chances = [(way, math.exp(sum(scores[t] for t in way))) for way in ways(word)]
        total = sum(p for _, p in chances)
        likelihood += n * math.log(total)
        for way, p in chances:
            for token in way:
                expected[token] += n * p / total
    assert expected_tokens(words, scores) == (pytest.approx(dict(expected)), pytest.approx(likelihood))


def test_fitted_token_scores_make_the_texts_likelier(spark, docs, texts):
    start = {bytes([b]): math.log(0.5 / 256) for b in range(256)} | {t: math.log(0.125) for t in (b" w", b" w1", b"w2", b"same")}
    words = Counter(b" " + w for _, t in texts if t for w in t.encode().split(b" "))
    likelihoods = [expected_tokens(words, fit_scores(docs, start, one_in=1, rounds=n))[1] for n in range(4)]
    assert likelihoods == sorted(likelihoods) and likelihoods[1] > likelihoods[0]
    assert fit_scores(docs.where("false"), start) == pytest.approx(start)


def test_every_text_shapes_the_scores(spark):
    """A token that only one of many texts has gains by it."""
    start = {bytes([i]): math.log(1 / 257) for i in range(256)} | {b" rare": math.log(1 / 257)}
    texts = [(i, f"word{i}") for i in range(50)]
    without, given = (fit_scores(spark.createDataFrame(rows, "doc_id bigint, text string"), start) for rows in (texts, [*texts, (50, "rare " * 500)]))
    assert given[b" rare"] > without[b" rare"]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, tmp_path, encoding):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs.where("doc_id is not null"), f"{tmp_path}/t", path, end_id=1, metadata=("words",), encoding=encoding)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in texts:
        if i is not None:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
    assert sorted(map(tuple, read_token_index(spark, f"{tmp_path}/t").collect())) == expected
    plan = spark.read.parquet(f"{tmp_path}/t").where("doc_id = 9").select("words")._jdf.queryExecution().executedPlan().toString()
    assert "tokens" not in plan.split("ReadSchema")[1]


def test_each_word_has_the_ids_that_the_tokenizer_gives_it(tokenizer_path):
    letters = [chr(code) for code in range(0xC0, 0x100)]
    words = [x + y for x in letters for y in ("", "x", "É.")]
    words += ["", "Don't", "it's!", "a_b", "ab_", "A<|endoftext|>", "x%%%", "é'", "µa", "ªb", "e\u0301t", "x" * 5000]
    encoder = PieceEncoder(tokenizer_path)
    for rows, bounds, ids in encoder.encode(pa.array(words), 1):
        for i, word in enumerate(words[rows]):
            assert ids[bounds[i] : bounds[i + 1] - 1].tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_token_files_have_the_layout_asked_for(spark, tokenizer_path, tmp_path):
    """Row groups, encodings and page indexes, as the files themselves tell."""
    docs = spark.range(3000).selectExpr("id doc_id", "repeat(concat('word', id % 7, ' '), 60) text").coalesce(1)
    for encoding, mark in (("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")):
        write_token_files(docs, f"{tmp_path}/{encoding}", tokenizer_path, end_id=1, encoding=encoding, row_group_bytes=20_000, page_bytes=4_000)
        groups, encodings, indexed = 0, set(), True
        files = list((tmp_path / encoding).glob("part-*"))
        for file in files:
            meta = pq.ParquetFile(file).metadata
            groups += meta.num_row_groups
            for i in range(meta.num_row_groups):
                column = meta.row_group(i).column(1)
                encodings |= set(column.encodings)
                indexed &= meta.row_group(i).column(0).has_offset_index and meta.row_group(i).column(0).has_column_index
        assert groups > len(files) and indexed
        assert mark in encodings or mark.replace("RLE", "PLAIN") in encodings
