"""Stages of the corpus pipeline on rows with missing, shared and repeated ids. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic

SCHEMA = "doc_id long, text string, lang string"


def passage(seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def rows_of(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_row_of_each_document_stays(spark):
    a, b, c, d, e = map(passage, range(5))
    rows = [(1, a), (2, a), (3, b), (3, b), (4, c), (4, a), (None, d), (None, d), (None, b), (None, e), (5, None), (6, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert rows_of(kept) == sorted([(1, a), (3, b), (4, c), (None, d), (None, e), (5, None), (6, None)], key=repr)


def test_leaks_are_dropped_by_row(spark, tmp_path):
    item, clean = passage(1) + ". " + passage(2, 4) + ".", passage(3)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, item), (1, clean), (None, item), (None, clean)]
    kept = drop_benchmark_leaks(spark, spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), str(tmp_path))
    assert rows_of(kept) == sorted([(1, clean), (None, clean)], key=repr)


@pytest.mark.parametrize("doc_id", [None, 2])
def test_toxic_rows_are_dropped_by_row(spark, tmp_path, doc_id):
    rows = [(i, f"{passage(i)} {'vile rotten' if i % 2 else 'plain'} {passage(-i)}") for i in range(1000, 1200)]
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(doc_id, f"{passage(7)} vile rotten {passage(8)}"), (doc_id, f"{passage(9)} plain {passage(10)}")]
    kept = drop_toxic(spark, spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA), str(tmp_path))
    assert [r for r in rows_of(kept) if r[0] == doc_id] == [odd[1]]
