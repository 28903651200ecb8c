"""The audit of filters against a step-by-step run. The documents are made up and include odd rows."""

from __future__ import annotations

import random
from itertools import permutations

from strata.llm.filter_audit import COUNTS, audit_filters, document_failures, run_filter_audit

SCHEMA = "doc_id long, text string, source string, part int, own string"


def failures(doc_id, text, earlier: set) -> set[str]:
    words = text.encode().split()
    return {
        name
        for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= x <= "Z" for x in text) > 2 * len(text),
            "D": any(x in "#$%&*|" for x in text),
            "E": text in earlier,
        }.items()
        if fails
    }


def made_up(rng: random.Random) -> list[tuple]:
    def text(size: int, kinds: int) -> str:
        words = [rng.choice("abX#é") + str(rng.randrange(kinds)) for _ in range(size)]
        return rng.choice([" ", "\n", "\x0b "]).join(words)

    texts = [text(rng.choice([3, 250]), rng.choice([5, 5000])).replace("X", rng.choice("Xx")).replace("#", rng.choice("#h")) for _ in range(60)]
    texts += [None, "", "", "\x85one\xa0word", "long " * 50_000] + texts[:20]
    return [(i * 7 % 1000, t, rng.choice(["web", "books", None]), 1, "x") for i, t in enumerate(texts)]


def test_audit_matches_a_run_of_every_order(spark, tmp_path):
    rng = random.Random(3)
    docs = made_up(rng)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs[::2]]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    seen: set = set()
    facts = []
    for i, text, source, *_ in sorted(docs, key=lambda d: d[0]):
        facts.append((source or "", failures(i, text or "", seen), *marks.get(i, (False, False))))
        seen.add(text or "")
    wanted = {}
    for part in {f[0] for f in facts}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            for step, name in enumerate(order, 1):
                lost = [f for f in left if name in f[1]]
                failing = [f for f in facts if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                removed_by[name] += len(lost)
                alone = sum(f[1] == {name} for f in failing)
                wanted[part, "".join(order), step] = [len(left), len(lost), len(failing) - len(lost), alone, sum(f[2] for f in lost), sum(f[3] for f in lost)]
        for (own, order, step), counts in wanted.items():
            if own == part:
                counts.append(removed_by[order[step - 1]])
    got = run_filter_audit(spark, str(tmp_path)).collect()
    assert len(got) == len(wanted) == 3 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in got} == wanted


def test_rows_without_id_are_no_repeats(spark):
    rows = [(None, "a", "s", 1, ""), (None, "a", "s", 1, ""), (2, "a", "s", 1, ""), (2, "a", "s", 1, ""), (3, "a", "s", 1, ""), (3, "b", "s", 1, "")]
    found = document_failures(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.failed >> 4) for r in found) == [(0, 0), (0, 0), (2, 0), (2, 0), (3, 0), (3, 1)]


def test_many_parts_and_odd_rows(spark):
    rows = spark.range(2500).selectExpr("cast(id % 1250 as string) part", "cast(id % 2 as int) failed", "null good", "true toxic")
    found = audit_filters(rows, "AB")
    assert found.count() == 1250 * 4
    assert {tuple(r[c] for c in COUNTS) for r in found.where("part = '7' and filter_order = 'BA' and step = 2").collect()} == {(0, 2, 0, 2, 0, 2, 4)}
    assert audit_filters(rows.limit(0), "AB").count() == 0
    missing = audit_filters(spark.createDataFrame([(None, None, None, None)], "part string, failed int, good boolean, toxic boolean"), "A")
    assert [tuple(r) for r in missing.collect()] == [(None, "A", 1, 1, 0, 0, 0, 0, 0, 0)]
