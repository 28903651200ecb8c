"""Web archives (WARC): writing pages with revisit records, and a reader that salvages damage."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.workspace import run_folder

END = "\r\n\r\n"
VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
#: Recovered payload bytes that a task hands on at a time, and bytes unpacked at a time.
BATCH_BYTES, SLICE_BYTES = 8 << 20, 16 << 10
#: Largest payloads of the pages that are written together; each group has files of its own.
SIZE_GROUPS = [16 << 10, 256 << 10, 4 << 20, 1 << 40]

RECORD_COLUMNS = (
    "file string, offset bigint, length bigint, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes bigint, payload binary, damage string"
)


def _line(name: str, value: Column) -> Column:
    """A header line, or NULL for a NULL value. Control characters can't end the line early."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " "), F.lit("\r\n"))


def _name(page: Column) -> Column:
    """The name of a page's record."""
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000, file_bytes: int = 128 << 20) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest ``page_id`` holds the payload and the others are revisit records that refer to it.
    A NULL ``html`` is an empty payload, a NULL ``url`` leaves the address out. Records aren't
    compressed, so that Spark's own text writer can put them on any storage. Payloads of one file
    have at most ``file_bytes`` together, or are one: pages are written by groups of similar size,
    with as many records a file as the largest of the group allow.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                         F.sha1(payload.cast("binary")).alias("digest"))
    holders = (
        pages.where(F.col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    # Written first, so that its size is known: a short list spares the payloads a shuffle.
    pages = pages.join(stored(holders, "repeated-payloads"), "digest", "left")
    again = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END)
    )
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    record = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _name(F.col("page_id"))),
        _line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(again, _name(F.col("holder")))),
        _line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    largest = pages.agg(F.max("size")).first()[0] or 0
    for above, most in zip([-1, *SIZE_GROUPS], SIZE_GROUPS, strict=False):
        if above < largest:
            group = pages.where((F.col("size") > above) & (F.col("size") <= most)).select(record.alias("value"))
            writer = group.write.mode("error" if above < 0 else "append").option("lineSep", END)
            writer.option("maxRecordsPerFile", max(1, file_bytes // min(most, max(largest, 1)))).text(path)


class Damaged(ValueError):
    """A record that fails its checks."""


class Found(NamedTuple):
    """A record, or a stretch of bytes given up (``damage`` says why)."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    damage: str | None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _sha1(digest: str) -> bytes | None:
    """The bytes of a SHA-1 digest in hexadecimal or base32 (none if misspelt); None for other digests."""
    name, _, value = digest.partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return None
    try:
        return bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, casefold=True)
    except ValueError:
        return b""


def _parse(data: bytes, at: int) -> tuple[int, Found]:
    """The record whose version line is at ``at`` in ``data``, and where it ends."""
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        raise Damaged("headers without end")
    headers = _headers(data[data.find(b"\r\n", at) + 2 : head])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    start, end = head + 4, head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("content length is wrong")
    payload, size = data[start:end], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http).get("content-length", "")
        size = int(size) if size.isascii() and size.isdigit() else None
    revisit = headers.get("warc-type") == "revisit"
    digest = _sha1(headers.get("warc-payload-digest", ""))
    if not revisit and digest is not None and hashlib.sha1(payload).digest() != digest:
        raise Damaged("payload digest is wrong")
    return end + 4, Found(at, end + 4 - at, headers, None if revisit else payload, size if revisit else len(payload), None)


def _unpack(data: bytes, at: int) -> tuple[int, Iterator[Found]]:
    """Where the gzip member at ``at`` ends, and the records and gaps in it, each with the member's place."""
    member, parts, end = zlib.decompressobj(31), [], at
    # In slices, since the decompressor copies all that follows the member.
    while not member.eof and end < len(data):
        piece = memoryview(data)[end : end + SLICE_BYTES]
        try:
            parts.append(member.decompress(piece))
        except zlib.error as error:
            raise Damaged("gzip member is damaged") from error
        end += len(piece)
    if not member.eof:
        raise Damaged("gzip member is cut off")
    end -= len(member.unused_data)
    inside = salvage(b"".join(parts), packed=False)
    first = []
    for found in inside:
        first.append(found)
        if not found.damage:
            break
    else:
        raise Damaged(first[0].damage if first else "gzip member is empty")
    return end, (found._replace(offset=at, length=end - at) for found in chain(first, inside))


def salvage(data: bytes, packed: bool = True) -> Iterator[Found]:
    """Records of an archive, plain or (if ``packed``) in gzip members, and its damaged gaps.

    After a record that fails its checks, the search goes on at the next version line or gzip
    member that holds a valid record; the bytes between are one gap.
    """
    at = gap = 0
    why = None
    # Where the next version line and gzip member begin, once looked for.
    ahead = dict.fromkeys((VERSION, GZIP) if packed else (VERSION,), -1)
    while at < len(data):
        try:
            if packed and data.startswith(GZIP, at):
                end, found = _unpack(data, at)
            else:
                end, record = _parse(data, at)
                found = [record]
        except Damaged as damage:
            why = why or str(damage)
            for mark, place in ahead.items():
                if place <= at:
                    found_at = data.find(mark, at + 1)
                    ahead[mark] = len(data) if found_at < 0 else found_at
            at = min(ahead.values())
            continue
        if gap < at:
            yield Found(gap, at - gap, {}, None, None, why)
        yield from found
        at = gap = end
        why = None
    if gap < len(data):
        yield Found(gap, len(data) - gap, {}, None, None, why)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; gaps are rows of type ``quarantined``.

    ``payload`` is NULL for revisits; ``payload_bytes`` and ``payload_digest`` (lower-case
    SHA-1) then are those of the page referred to. Gaps have their place and length, and
    ``damage`` names the check that failed. What lies in a gzip member has the member's place and length. Each file is read by one task, as a whole.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def row(file: str, x: Found) -> tuple:
        digest = x.headers.get("warc-payload-digest", "")
        digest = (_sha1(digest) or b"").hex() or digest.removeprefix("sha1:").lower() or None
        if x.payload is not None:
            digest = hashlib.sha1(x.payload).hexdigest()
        return (
            file, x.offset, x.length, "quarantined" if x.damage else x.headers.get("warc-type"), x.headers.get("warc-record-id"),
            x.headers.get("warc-target-uri"), x.headers.get("warc-refers-to"), digest, x.payload_bytes, x.payload, x.damage,
        )

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), schema, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=schema)

    def read(batches):
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    rows.append(row(file.as_py(), found))
                    held += found.payload_bytes or 0
                    if held > BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return files.mapInArrow(read, RECORD_COLUMNS)


def page_of(record: Column) -> Column:
    """The ``page_id`` in a record's name."""
    return F.regexp_extract(record, "^<urn:page:(.*)>$", 1)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    path = run_folder(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).where("record_type != 'quarantined'").select(
        page_of(F.col("record_id")).cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of(F.col("refers_to")).cast(kind).alias("refers_to"),
        "target_uri",
    )
