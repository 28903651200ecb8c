"""Trained operators on made-up labelled documents, and tool calls made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import QUALITY_SHARES, mix_to_target
from strata.llm.decontamination import benchmark_items, find_leaks
from strata.llm.mixing import domain_posteriors, fit_domains, fit_rates, mix_documents, run_quality_mix
from strata.llm.span_model import NONE, SpanModel, marginals, resting
from strata.llm.tool_calls import canonical, faults, link_tool_calls
from strata.llm.toxicity import fit_toxicity, score_toxicity


def test_marginals_match_enumeration():
    model = SpanModel(np.array([-2.0, 3.0, 0.5]), np.array([[0.2, -1.0], [0.3, 0.7]]))
    codes = np.array([[0, 1, 2, 0], [2, 0, NONE, NONE]])
    got, _ = marginals(model, codes)
    ahead, behind = resting(model)
    for row, n in ((0, 4), (1, 2)):
        total, hit = 0.0, np.zeros(n)
        for states in itertools.product((0, 1), repeat=n + 1):
            weight = ahead[states[0]] * behind[states[-1]]
            for t in range(n):
                weight *= np.exp(model.moves[states[t], states[t + 1]] + states[t + 1] * model.words[codes[row, t]])
            total += weight
            hit += weight * np.array(states[1:])
        assert np.allclose(got[row, :n], hit / total)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents of common words; toxic ones hold words of their own, poor ones repeat a few."""
    rng = random.Random(3)
    words = [f"plain{i}" for i in range(400)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(20, 60))
        toxic, poor = i % 5 == 0, i % 4 == 1
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["Nasty,", "vile", "rotten."]))
        if poor:
            text = [f"buy{rng.randrange(9)}" for _ in text]
        rows.append((i, " ".join(text), int(toxic and not poor), 1 - int(poor), "x"))
    rows += [(1000, None, None, None, "x"), (1001, "", 0, 1, "x"), (None, "vile", 1, 1, "x")]
    return spark.createDataFrame(rows, "doc_id int, text string, toxic int, quality int, label string")


def test_toxicity_on_held_out_documents(labelled):
    model = fit_toxicity(labelled, labelled.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    rows = score_toxicity(labelled, model).join(labelled.drop("label"), "doc_id").where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.97
    spans = [r.text[s.start : s.start + s.length].lower() for r in rows for s in r.spans]
    assert spans and np.mean([any(w in s for w in ("nasty", "vile", "rotten")) for s in spans]) > 0.9
    assert score_toxicity(labelled, model).where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_without_labels(labelled):
    model = fit_toxicity(labelled, labelled.select("doc_id", "toxic").where("false"))
    assert score_toxicity(labelled, model).where("score > 0.5").count() == 0


def test_mix_meets_its_targets(labelled):
    labels = labelled.where("doc_id % 3 != 0").select("doc_id", (1 - F.col("quality")).alias("domain"))
    rows = mix_documents(labelled, labels, [0.5, 0.5]).collect()
    tokens = sum(np.array(r.domains) * r.n_tokens * r.rate for r in rows)
    assert abs(tokens[0] / tokens.sum() - 0.5) < 0.01
    natural = sum(np.array(r.domains) * r.n_tokens for r in rows)
    assert (tokens >= 0.99 * natural).all() and len(rows) == labelled.count() and min(r.rate for r in rows) >= 0
    copied = sum(r.copies * r.n_tokens for r in rows)
    assert abs(copied / tokens.sum() - 1) < 0.1
    found = {r.doc_id: int(np.argmax(r.domains)) for r in domain_posteriors(labelled, fit_domains(labelled, labels, 2)).collect()}
    known = labelled.where("doc_id % 3 = 0").collect()
    assert np.mean([found[r.doc_id] == 1 - r.quality for r in known]) > 0.95


def test_quality_mix_repeats_good_text(spark, tmp_path):
    """Of the made-up words, 86.5 % are in good documents."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"{'buy' if i % 200 < 27 else 'plain'}{rng.randrange(50)}" for _ in range(40)), int(i % 200 >= 27)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = run_quality_mix(spark, str(tmp_path)).collect()
    natural, tokens = (sum(np.array(r.domains) * r.n_tokens * rate for r, rate in zip(mixed, rates, strict=True)) for rates in ([1] * 1000, [r.rate for r in mixed]))
    assert abs(tokens[0] / tokens.sum() - 0.88) < 0.002
    assert tokens[0] > 1.1 * natural[0] and abs(tokens[1] / natural[1] - 1) < 0.01


def test_rates_never_turn_negative(spark):
    rows = [(i, 100, [1.0, 0.0] if i % 2 else [0.6, 0.4]) for i in range(40)]
    rated = fit_rates(spark.createDataFrame(rows, "doc_id int, n_tokens long, domains array<double>"), [0.9, 0.1], 4000.0).collect()
    tokens = sum(np.array(r.domains) * r.n_tokens * r.rate for r in rated)
    assert np.allclose(tokens, [3600, 400], rtol=0.01) and min(r.rate for r in rated) >= 0


def test_kept_documents_meet_the_target(spark, tmp_path):
    """Made-up texts, many of them of unsure domain; the corpus itself must have the target weights."""
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        poor = i % 5 == 0
        blend = rng.choice([0.05, 0.45])
        rows.append((i, " ".join(f"{'buy' if (rng.random() < blend) != poor else 'plain'}{rng.randrange(50)}" for _ in range(12)), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    docs.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = mix_to_target(spark, docs.select("doc_id", "text"), str(tmp_path)).groupBy("doc_id").count().collect()
    times = {r.doc_id: r["count"] for r in mixed}
    model = fit_domains(docs, docs.select("doc_id", (1 - F.col("quality")).alias("domain")), 2)
    tokens = sum(np.array(r.domains) * r.n_tokens * times[r.doc_id] for r in domain_posteriors(docs, model).collect())
    assert len(times) == 3000
    assert abs(tokens[0] / tokens.sum() - QUALITY_SHARES[0]) < 0.004


def test_targets_out_of_reach_keep_all_documents(spark):
    posteriors = spark.createDataFrame([(i, 100, [0.7, 0.3, 0.0]) for i in range(9)], "doc_id int, n_tokens long, domains array<double>")
    rates = [r.rate for r in fit_rates(posteriors, [0.6, 0.3, 0.1], keep_all=True).collect()]
    assert min(rates) >= 1 and max(rates) < 1.5


def test_leaks_are_found_in_long_and_edited_texts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 40))) + "? " + " ".join(word() for _ in range(rng.randint(1, 6))) + ".") for i in range(120)]
    filler = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, f"{filler(i * 7)} {text.upper()} {filler(30)}") for i, text in items]
    docs += [(1000 + i, filler(300) + " " + " ".join(text.split()[: len(text.split()) // 3])) for i, text in items]
    docs += [(2000, None), (2001, ""), (None, items[0][1])]
    benchmark = benchmark_items(spark.createDataFrame([*items, (500, None), (501, "")], "item_id int, text string"))
    found = find_leaks(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, item_id int"), benchmark).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["item_id"]) for r in found) == sorted([(-1, 0), *((i, i) for i, _ in items)])


def test_leaks_without_the_last_sentence_are_found(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    questions = [(i, words(20) + "?") for i in range(30)]
    benchmark = benchmark_items(spark.createDataFrame([(i, f"{text} {words(1 + i % 4)}.") for i, text in questions], "item_id int, text string"))
    docs = spark.createDataFrame([(i, f"{words(50)} {text} {words(50)}") for i, text in questions], "doc_id int, text string")
    assert sorted((r.doc_id, r["item_id"]) for r in find_leaks(docs, benchmark).collect()) == [(i, i) for i in range(30)]


def test_tool_calls_are_linked_ordered_and_validated(spark):
    tools = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}
    calls = [(f"c{i}", 1, f"c{i - 1}", "add", '{"a": %d}' % i) for i in range(70)]
    calls += [("x", 2, "y", "add", '{"a":1}'), ("y", 2, "x", "add", '{"a":1}'), ("bad", 3, None, "add", '{"a":true,"b":1}'), ("torn", 3, None, "add", "{"),
              ("odd", 3, None, "none", None), (None, 4, None, "add", '{"a":1}'), ("c5", 1, "c4", "add", '{"a": 5}'), ("quiet", 5, "gone", "add", '{"a":1}')]
    results = [(f"c{i}", f"r{i}") for i in range(70)] + [("lost", "r"), (None, "r"), ("x", "r"), ("y", "r")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "call_id string, conv_id int, after string, name string, arguments string"),
        spark.createDataFrame(results, "call_id string, content string"), tools,
    ).collect()
    got = {r.call_id: r for r in rows}
    assert len(rows) == 70 + 7 + 1
    assert all(got[f"c{i}"].depth == i and got[f"c{i}"].status == "linked" for i in range(70))
    assert got["c3"].message == '{"call":{"arguments":{"a":3},"id":"c3","name":"add"},"result":"r3"}'
    assert {k: got[k].status for k in ("x", "y", "bad", "torn", "odd", "lost", "quiet", None)} == {
        "x": "cycle", "y": "cycle", "bad": "invalid arguments", "torn": "invalid arguments", "odd": "unknown tool", "lost": "no call",
        "quiet": "no result", None: "no result",
    }
    assert got["bad"].problems == ["$.a: not integer", "$.b: unknown"]
    assert faults([1, "a"], {"type": "array", "items": {"type": "number"}}) == ["$[1]: not number"]
    assert canonical({"b": 1, "a": "é"}) == '{"a":"é","b":1}'


def test_good_text_gains_weight_with_few_copies(spark, tables):
    """Documents that the quality classifier never saw are told apart, so that no more copies are made than the target needs."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null").selectExpr("doc_id", "1 - quality domain")
    model = fit_domains(docs, labels.where("doc_id % 4 != 0"), 2)
    found = domain_posteriors(docs, model)
    judged = found.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum((r.domains[0] >= 0.5) == (r.domain == 0) for r in judged) > 0.96 * len(judged)
    good, total = (sum(x) for x in zip(*((r.domains[0] * r.n_tokens, r.n_tokens) for r in found.collect()), strict=True))
    target = good / total + 0.01
    rates = [(r.rate, r.n_tokens, r.domains[0]) for r in fit_rates(found, [target, 1 - target], keep_all=True).collect()]
    assert min(rate for rate, *_ in rates) >= 1
    mixed = sum(rate * n for rate, n, _ in rates)
    assert sum(rate * n * share for rate, n, share in rates) / mixed == pytest.approx(target, abs=2e-3)
    # With perfect knowledge the mix would grow by a hundredth over the share of other text.
    assert mixed / total < 1 + 0.01 / (1 - target) * 1.6
