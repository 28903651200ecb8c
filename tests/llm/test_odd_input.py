"""Input that breaks careless code: cut-off emoji, huge numbers, empty tables, long archives. All of it is made up."""

from __future__ import annotations

import gzip
import json
import random
import time

import pyarrow as pa
import pytest

from strata.llm import archives
from strata.llm.archives import read_archives, salvage, write_archives
from strata.llm.decontamination import find_leaks
from strata.llm.token_files import PieceEncoder
from strata.llm.tool_calls import canonical, link_tool_calls, parsed_arguments
from tests.llm.test_archives import record

ITEMS = "item_id long, question string, answer string"
DOCS = "doc_id long, text string, question string"


@pytest.mark.parametrize("items", [[], [(1, None, None), (2, "", " ,. ")]])
def test_a_benchmark_without_words_finds_no_leaks(spark, items):
    docs = spark.createDataFrame([(1, "some text", ""), (2, None, ""), (None, "", "")], DOCS)
    assert find_leaks(docs, spark.createDataFrame(items, ITEMS)).collect() == []


def test_the_answer_must_be_there_too(spark):
    """A document with the question alone is no leak."""
    question, answer = "what colour has the sky over the old harbour at noon", "it is a pale and even blue there"
    docs = [(1, f"x y {question} z {answer} q", ""), (2, f"x y {question} z and nothing else follows", ""), (3, answer, ""), (None, f"{question} {answer}", "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, question, answer)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (None, 7)}


def test_odd_arguments_are_reported(spark):
    tools = {"f": {"type": "object"}}
    texts = ['{"a":1e999}', '{"a":"\\ud83d"}', '{"\\ud83d":1}', '{"a":NaN}', "[" * 100_000, "{", "", None, '{"a":1.0,"b":[2e0]}', '{"a":"' + "x" * 1_000_000 + '"}']
    calls = spark.createDataFrame([(i, 1, None, "f", text) for i, text in enumerate(texts)], "call_id int, conv_id int, after int, name string, arguments string")
    results = spark.createDataFrame([(i, "done") for i in range(len(texts))], "call_id int, content string")
    found = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert [found[i].status for i in range(len(texts))] == ["invalid arguments"] * 8 + ["linked"] * 2
    assert [json.loads(found[i].message)["call"]["arguments"] for i in range(8)] == texts[:8]
    assert json.loads(found[8].message)["call"]["arguments"] == {"a": 1, "b": [2]}
    none = calls.limit(0)
    assert link_tool_calls(none, results.limit(0), tools).count() == 0


def test_each_whole_number_has_one_form():
    for same in (["1", "1.0", "1e0", "10e-1"], ["1e22", "10000000000000000000000"], ["0", "-0.0"]):
        assert len({canonical(parsed_arguments(text)) for text in same}) == 1
    assert canonical(parsed_arguments("0.10")) == "0.1"


def test_packed_archives_take_linear_time():
    rng = random.Random(1)
    parts = [gzip.compress(record(f"r{i}", rng.randbytes(20_000))) for i in range(400)]
    times = []
    for copies in (1, 4):
        data = b"".join(parts * copies)
        start = time.process_time()
        assert sum(1 for found in salvage(data) if not found.damage) == 400 * copies
        times.append(time.process_time() - start)
    assert times[1] < 10 * times[0]


def test_no_byte_of_a_packed_archive_is_unpacked_twice(monkeypatch):
    """The decompressor is given each member's bytes, and at most one slice of what follows."""
    given = []

    class Counted:
        def __init__(self, kind):
            self.inner = real(kind)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def decompress(self, piece):
            given.append(len(piece))
            return self.inner.decompress(piece)

    real = archives.zlib.decompressobj
    monkeypatch.setattr(archives.zlib, "decompressobj", Counted)
    data = b"".join(gzip.compress(record(f"r{i}", random.Random(i).randbytes(50_000))) for i in range(50))
    assert len(list(salvage(data))) == 50
    assert sum(given) <= len(data) + 50 * archives.SLICE_BYTES


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    pages = [(i, "u", chr(97 + i % 26) * (300_000 if i % 5 == 0 else 3_000) + str(i)) for i in range(60)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w", file_bytes=700_000)
    sizes = [p.stat().st_size for p in (tmp_path / "w").glob("part-*")]
    assert max(sizes) < 750_000 and sum(sizes) > 12 * 300_000
    assert read_archives(spark, f"{tmp_path}/w").where("record_type = 'response'").count() == 60
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_pieces_are_encoded_as_whole_texts_are(tokenizer_path):
    encoder = PieceEncoder(tokenizer_path)
    rng = random.Random(4)
    signs = "abcdefXYZ éÀß×÷ÿ.,;'’-()…1290́Σς \t\n"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(800)] + [None, "", "don't l'été,'s (x)", "word " * 200_000]
    encoder.encode(pa.array(texts[:1]), 1)
    seen = 0
    for rows, bounds, ids in encoder.encode(pa.array(texts), 1):
        for i, text in enumerate(texts[rows]):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            seen += 1
    assert seen == len(texts) and encoder.known
    encoder.forget()
    assert not encoder.known
