"""What each filter does in every order in which a set of filters can be applied.

A document's fate depends only on which filters it fails. So each combination of failures has one
wide integer, with a field for every outcome of every step of every order, and the outcomes of a
whole table are the sum of its documents' integers. Fields have 64 bits, which no number of
documents can fill, so no sum runs over into the next field.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Counts per step, in the order of their fields.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
#: Parts whose sums a task holds at a time; with five filters each takes 34 kB.
HELD_PARTS = 1_000


def steps_of(filters: str) -> list[tuple[str, int]]:
    """Every step of every order of ``filters`` as (order, step from 0)."""
    return [("".join(order), step) for order in permutations(filters) for step in range(len(filters))]


def outcomes(filters: str, failed: int, good: bool, toxic: bool) -> np.ndarray:
    """What happens to one document at each step: a row per step, a column per count.

    Bit ``i`` of ``failed`` tells that it fails ``filters[i]``.
    """
    names = {name for i, name in enumerate(filters) if failed >> i & 1}
    table = np.zeros((len(steps_of(filters)), len(COUNTS)), "<u8")
    removals = dict.fromkeys(filters, 0)
    for row, (order, step) in enumerate(steps_of(filters)):
        gone = bool(names & set(order[:step]))
        fails = order[step] in names
        removed = fails and not gone
        removals[order[step]] += removed
        table[row, :6] = (not gone and not fails, removed, fails and gone, names == {order[step]}, removed and good, removed and toxic)
    table[:, 6] = [removals[order[step]] for order, step in steps_of(filters)]
    return table


def packed_outcomes(filters: str) -> list[int]:
    """The integer of each combination: failures, plus a bit for good and one for toxic documents."""
    size = len(filters)
    tables = (outcomes(filters, code % (1 << size), bool(code >> size & 1), bool(code >> size & 2)) for code in range(4 << size))
    return [int.from_bytes(table.tobytes(), "little") for table in tables]


def unpacked(total: int, filters: str) -> np.ndarray:
    """The counts in a sum of integers, as :func:`outcomes` has them."""
    shape = len(steps_of(filters)), len(COUNTS)
    return np.frombuffer(total.to_bytes(8 * shape[0] * shape[1], "little"), "<u8").reshape(shape)


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """Outcomes of ``filters`` (one letter each) per part, order and step.

    ``rows`` has a row per document: ``part``, ``failed`` (bit ``i`` for ``filters[i]``), ``good``
    and ``toxic``; NULL there counts as 0 or false. Returns ``part``, ``filter_order``, ``step``
    (from 1) and, among the part's documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (of those removed) and ``shapley`` (removed by its
    filter over all orders). Every part has all steps; no documents give no rows.

    Tasks sum their documents' integers per part, so a part's size doesn't matter to the shuffle.
    """
    size = len(filters)
    flags = F.coalesce(F.col("good"), F.lit(False)).cast("int") + 2 * F.coalesce(F.col("toxic"), F.lit(False)).cast("int")
    coded = rows.select("part", (F.coalesce("failed", F.lit(0)) + (1 << size) * flags).cast("int").alias("code"))
    names = ["part", "place", *COUNTS]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, sums = packed_outcomes(filters), {}

        def counted() -> Iterator[pa.RecordBatch]:
            for part, total in sums.items():
                table = unpacked(total, filters).astype(np.int64)
                columns = [pa.array([part] * len(table), pa.string()), pa.array(np.arange(len(table), dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, table.T.copy())], names)

        for batch in batches:
            for part, code in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + packed[code]
                if len(sums) > HELD_PARTS:
                    yield from counted()
                    sums.clear()
        yield from counted()

    counts = coded.mapInArrow(add_up, "part string, place int, " + ", ".join(f"{name} bigint" for name in COUNTS))
    totals = counts.groupBy("part", "place").agg(*[F.sum(name).alias(name) for name in COUNTS])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    return totals.select(
        "part", F.get(orders, F.floor(F.col("place") / size).cast("int")).alias("filter_order"), (F.col("place") % size + 1).alias("step"), *COUNTS
    )


def _bits(*conditions: Column) -> Column:
    """Conditions as bits of an integer, the first as the lowest."""
    return sum((condition.cast("int") * (1 << i) for i, condition in enumerate(conditions)), F.lit(0))


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed``: which of five quality filters a text fails.

    A: fewer than 200 words. B: less than half of its words are distinct. C: over 2 % of its
    characters are A-Z. D: it holds one of ``#$%&*|``. E: a document with a smaller ``doc_id`` has
    the same text. Words lie between ASCII white space. A NULL text or source is an empty one. A
    row without ``doc_id`` is no repeat and makes none.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    counted = texts.select("doc_id", "part", "text", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    own = _bits(F.col("words") < 200, 100 * F.col("distinct") < 50 * F.col("words"), 100 * capitals > 2 * F.length("text"), F.col("text").rlike(r"[#$%&*|]"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    # Stored, since the texts are read once and their digests used twice.
    judged = stored(counted.select("doc_id", "part", own.alias("own"), digest.alias("digest")), "filter-failures")
    # The first document of each text is looked up by its id, so a text with countless copies is no hot key.
    named = judged.where("doc_id is not null")
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(16))
    repeats = named.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("own") + 16 - F.coalesce("first", F.lit(0))).alias("failed"))
    return repeats.unionByName(judged.where("doc_id is null").select("doc_id", "part", F.col("own").alias("failed")))


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality filters in all 120 orders over all documents, per source."""
    failures = document_failures(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("doc_id is not null")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failures.join(marks, "doc_id", "left"), "ABCDE")
