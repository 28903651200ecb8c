"""Incremental upserts into a managed, partitioned Parquet table.

Without a transactional table format, an upsert is done the way a Spark user does it
by hand: find the partitions a batch touches, merge the batch into just those
partitions, stage the merged rows in a fresh folder, and overwrite only those
partitions from the staged copy (dynamic partition overwrite). The table is never read
and overwritten at the same time. A key whose version moves it to another partition
leaves its old one, because the partition holding its previous row is touched too.

The swap is not atomic: a reader running during the overwrite of a partition may see
it empty or half written. Re-applying a batch gives the same table (idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.sources.files import read_parquet, write_parquet
from strata.workspace import run_folder


def create_partitioned_table(df: DataFrame, table: str, partition_by: str) -> DataFrame:
    """Create (or replace) managed table ``table`` from ``df``, partitioned by one column."""
    df.write.mode("overwrite").format("parquet").partitionBy(partition_by).saveAsTable(table)
    return df.sparkSession.table(table)


def _partition_literal(value) -> str:
    """A partition value as SQL: numbers as they are, NULL, and any other value quoted."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _overwrite_partitions(staged: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``staged`` (dynamic partition overwrite).

    ``insertInto`` ignores a per-write overwrite-mode option, so the session setting is
    switched for the duration of the insert and then restored.
    """
    conf = staged.sparkSession.conf
    key = "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key, "static")
    conf.set(key, "dynamic")
    try:
        staged.write.mode("overwrite").insertInto(table)
    finally:
        conf.set(key, before)


def upsert(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    partition_by: str,
) -> DataFrame:
    """Merge ``changes`` into ``table``: per key the row with the highest ``version`` wins.

    Only partitions holding a changed key, before or after the merge, are rewritten.
    The list of touched partition values is small (one value per partition) and is the
    only thing brought to the driver.
    """
    current = spark.table(table)
    columns = current.columns
    batch = changes.select(*columns)
    changed_keys = batch.select(*keys).distinct()
    previous_home = current.join(changed_keys, list(keys), "left_semi").select(partition_by)
    touched = [r[0] for r in batch.select(partition_by).union(previous_home).distinct().collect()]
    if not touched:
        return current
    home = F.col(partition_by)
    affected = current.where(home.isin([v for v in touched if v is not None]) | (home.isNull() & F.lit(None in touched)))
    merged = latest_per_key(affected.unionByName(batch), list(keys), list(version)).select(*columns)

    staging = run_folder(spark, f"{table}-staging")
    write_parquet(merged, staging, partition_by=[partition_by])
    staged = read_parquet(spark, staging, schema=current.schema).select(*columns)
    _overwrite_partitions(staged, table)

    kept = {r[0] for r in staged.select(partition_by).distinct().collect()}
    for value in set(touched) - kept:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_by} = {_partition_literal(value)})")
    spark.catalog.refreshTable(table)
    return spark.table(table)
