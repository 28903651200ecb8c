"""Archives: round trips and salvage. Pages and damage are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

from strata.llm.archives import page_of, read_archives, salvage, write_archives


def record(name: str, payload: bytes) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_round_trip_with_revisits(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c\r\nWARC-Type: x", "WARC/1.1\r\n\r\n"), (4, "u", None), (5, "u", ""), (6, "u", "same"), (7, "u", "same")]
    df = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, payload string")
    write_archives(df, f"{tmp_path}/w")
    rows = {int(r.page): r for r in read_archives(spark, f"{tmp_path}/w").withColumn("page", page_of("record_id")).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    for page, _, html in pages:
        body = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert rows[page].payload == (None if page == 1 else body)
    assert [p for p in rows if rows[p].record_type == "revisit"] == [1]
    assert rows[1].refers_to == "<urn:page:2>"
    assert read_archives(spark, f"{tmp_path}/w").where("record_type = 'quarantined'").count() == 0


def test_salvage_finds_records_after_damage():
    parts = [record(f"r{i}", bytes([65 + i]) * 500) for i in range(5)]
    for pack in (bytes, gzip.compress):
        packed = [pack(p) for p in parts]
        middle = bytearray(packed[2])
        middle[len(middle) // 2] ^= 0xFF
        data = b"".join([packed[0], b"junk", packed[1], bytes(middle), packed[3], packed[4][:-9]])
        found = list(salvage(data))
        good = [x.headers["warc-record-id"] for x in found if not x.damage]
        assert good == ["r0", "r1", "r3"]
        gaps = [(x.offset, x.length) for x in found if x.damage]
        starts = [len(packed[0]), len(packed[0]) + 4 + len(packed[1])]
        assert gaps == [(starts[0], 4), (starts[1], len(middle)), (len(data) - len(packed[4]) + 9, len(packed[4]) - 9)]
        assert sum(x.length for x in found) == len(data)
    assert list(salvage(b"")) == []


def test_all_records_of_a_gzip_member_are_found():
    parts = [record(f"r{i}", bytes([65 + i]) * 500) for i in range(4)]
    damaged = parts[1].replace(b"B" * 500, b"B" * 499 + b"?")
    member = gzip.compress(parts[0] + damaged + parts[2])
    found = list(salvage(member + gzip.compress(parts[3])))
    assert [x.headers.get("warc-record-id") for x in found] == ["r0", None, "r2", "r3"]
    assert [x.damage for x in found] == [None, "payload digest is wrong", None, None]
    assert {(x.offset, x.length) for x in found[:3]} == {(0, len(member))} and found[3].offset == len(member)


def test_base32_digests_are_checked(spark, tmp_path):
    payload = b"A" * 500
    digest = hashlib.sha1(payload)
    whole = record("r", payload).replace(digest.hexdigest().encode(), base64.b32encode(digest.digest()))
    assert [x.damage for x in salvage(whole + whole.replace(b"AAA", b"AAB", 1))] == [None, "payload digest is wrong"]
    (tmp_path / "a.warc").write_bytes(whole.replace(b"resource", b"revisit"))
    assert read_archives(spark, str(tmp_path)).first().payload_digest == digest.hexdigest()
