"""Rewrite a table in several storage formats and codecs, and check each copy.

For every (format, codec) the table is written, its data files are measured, and the
copy is read back under the original schema and compared with the input by an
order-independent fingerprint (row count and sum of row hashes), which needs no shuffle.
A lossy copy fails the query with an error instead of reporting a size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.files import data_file_bytes, fingerprint, read_format, write_format
from strata.workspace import ensure_checkpoint_dir

DEFAULT_TARGETS = (
    ("parquet", "snappy"),
    ("parquet", "zstd"),
    ("orc", "zlib"),
    ("json", "gzip"),
    ("csv", "gzip"),
)


def convert_formats(df: DataFrame, folder: str, targets: Sequence[tuple[str, str]] = DEFAULT_TARGETS) -> DataFrame:
    """One row per (format, codec): rows read back and bytes of data files on disk.

    The input is checkpointed once to the shared folder, so it is computed a single time
    however many copies are written.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    source = df.checkpoint(eager=True)
    expected = fingerprint(source)
    expected_rows = expected.select("rows").scalar()
    expected_hash = expected.select("hash_sum").scalar()
    reports = []
    for fmt, codec in targets:
        path = f"{folder}/{fmt}_{codec}"
        write_format(source, path, fmt, codec)
        back = fingerprint(read_format(spark, path, fmt, source.schema))
        same = (F.col("rows") == expected_rows) & (F.col("hash_sum") == expected_hash)
        reports.append(
            back.select(
                F.lit(fmt).alias("format"),
                F.lit(codec).alias("codec"),
                F.when(same, F.col("rows"))
                .otherwise(F.raise_error(F.lit(f"{fmt}/{codec} copy does not match its input")))
                .cast("bigint")
                .alias("rows"),
                data_file_bytes(spark, path).select("bytes").scalar().alias("bytes"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
