"""Typed readers and writers for the bronze, silver and gold layers.

Reads always take a declared schema (CSV and JSON are never inferred), writes always
replace their target, and text formats are written so that they read back exactly:
quotes inside values are doubled, surrounding spaces are kept, empty strings stay
distinct from NULL and timestamps keep their microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text patterns for zone-less and zoned timestamps in CSV and JSON, to the microsecond.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marker that no real field holds; reading with it as the NULL text lets an empty
# unquoted field be NULL while a quoted empty field stays an empty string.
_NO_NULL_TEXT = "\u0000"

PathLike = str | Sequence[str]


def _paths(path: PathLike) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def _load(reader_call, path: PathLike) -> DataFrame:
    try:
        return reader_call(_paths(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: PathLike, schema: T.StructType | None = None,
                 merge_schema: bool = False, recursive: bool = False) -> DataFrame:
    """Read Parquet; with ``merge_schema`` the files' columns are unioned (missing ones NULL);
    with ``recursive`` every file below the path is read and folder names are not columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return _load(lambda p: reader.parquet(*p), path)


def read_where(spark: SparkSession, path: str, condition: Column, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet table keeping the rows that match ``condition``.

    Conditions on partition columns prune whole folders when files are listed
    (``PartitionFilters``); conditions on data columns are pushed into the Parquet reader
    (``PushedFilters``) and skip row groups by their statistics.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return _load(lambda p: reader.parquet(*p), path).where(condition)


def read_csv(
    spark: SparkSession,
    path: PathLike,
    schema: T.StructType,
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    keep_empty_strings: bool = True,
    recursive: bool = False,
    file_glob: str | None = None,
    multi_line: bool = False,
    corrupt_record: str | None = None,
) -> DataFrame:
    """Read delimited text under ``schema`` in permissive mode.

    A field that is empty, missing or unparseable becomes NULL on its own; the rest of
    the line is kept and no line is dropped. Gzipped files are decoded by extension (they
    do not split, so each file is one task). ``multi_line`` accepts line breaks inside quoted
    values; plain files then don't split either. ``encoding`` takes Java charset names such
    as ``ISO-8859-1``. ``corrupt_record`` names a text column of ``schema`` that holds each
    line that could not be read in full.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if keep_empty_strings:
        reader = reader.option("nullValue", _NO_NULL_TEXT)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if corrupt_record:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_record)
    return _load(lambda p: reader.csv(p), path)


def load_checked_csv(spark: SparkSession, path: PathLike, schema: T.StructType, out: str, **options) -> tuple[DataFrame, DataFrame]:
    """Store delimited text under ``out``, lines that could be read in full apart from those that couldn't, and return both.

    Takes the options of :func:`read_csv`. The first result has the typed rows. The second has, for each
    rejected line, its ``file``, the ``line`` as it stands there, a ``reason`` (``field count`` if it has more or
    fewer fields than ``schema``, else ``bad field``) and the fields that could be read. Every line is in
    exactly one of the two. They are stored because Spark judges a line by the columns that a query
    needs: only a query that needs all of them finds every bad field.
    """
    options = {"keep_empty_strings": False} | options
    rows = read_csv(spark, path, T.StructType([*schema.fields, T.StructField("line", T.StringType())]), corrupt_record="line", **options)
    # Text columns take any value, so a line that still doesn't fit them has another number of fields.
    as_text = ", ".join(f"f{i} string" for i in range(len(schema.fields))) + ", line string"
    marks = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "line", "quote": '"', "escape": '"', "sep": options.get("sep", ",")}
    misfit = F.from_csv("line", as_text, marks)["line"].isNotNull()
    judged = rows.select(
        F.col("_metadata.file_path").alias("file"), "line", F.when(misfit, "field count").when(F.col("line").isNotNull(), "bad field").alias("reason"),
        *schema.fieldNames(), F.col("line").isNotNull().alias("rejected"),
    )
    judged.write.partitionBy("rejected").parquet(out)
    stored = spark.read.schema(judged.schema).parquet(out)
    return stored.where("not rejected").select(*schema.fieldNames()), stored.where("rejected").drop("rejected")


def read_json_documents(spark: SparkSession, path: PathLike, schema: T.StructType,
                        multi_line: bool = True, file_glob: str | None = None,
                        recursive: bool = False) -> DataFrame:
    """Read JSON under ``schema``: whole (possibly indented) documents, or JSON Lines."""
    reader = (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return _load(lambda p: reader.json(p), path)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    single_file: bool = False,
    compression: str | None = None,
) -> None:
    """Replace the Parquet table at ``path``.

    ``single_file`` writes one part file, for small gold results only: the upstream work
    stays parallel up to its last shuffle and only the final write runs in one task.
    With ``partition_by``, rows are first brought together by those columns, so that each
    folder gets one file, or several where adaptive execution splits a large one.
    """
    out = df.coalesce(1) if single_file else df
    if partition_by and not single_file:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
    compression: str | None = None,
    single_file: bool = False,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Replace the headed CSV output at ``path`` (a folder of part files)."""
    out = df.coalesce(1) if single_file else df
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_format(df: DataFrame, path: str, fmt: str, codec: str | None = None) -> None:
    """Replace ``path`` with ``df`` in ``fmt`` (parquet, orc, json, csv) and ``codec``."""
    if fmt == "csv":
        write_csv(df, path, compression=codec)
        return
    writer = df.write.mode("overwrite").format(fmt)
    if codec:
        writer = writer.option("compression", codec)
    if fmt == "json":
        writer = writer.option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).option(
            "timestampFormat", TIMESTAMP_FORMAT
        )
    writer.save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back what :func:`write_format` wrote, under the original schema."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return read_json_documents(spark, path, schema, multi_line=False)
    return spark.read.schema(schema).format(fmt).load(path)


def data_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: total size in bytes of the data files under ``path`` (metadata files excluded).

    Sizes come from the distributed ``binaryFile`` listing; file contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(path)
    )
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent summary of a table's rows: count and the sum of row hashes.

    Two tables with the same fingerprint hold the same multiset of rows (up to 64-bit
    hash collisions). It is one pass with partial aggregation, so comparing large tables
    needs no shuffle.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("hash_sum")
    )
