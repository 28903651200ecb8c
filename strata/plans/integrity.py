"""Do the keys of each table lead somewhere? A report to read before trusting a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.stations import flatten_station_status
from strata.sources.files import read_table

#: Referring table and column, then the table and column it points to.
LINKS = [
    ("ratings", "movie_id", "movies", "movie_id"),
    ("trips", "pu_location_id", "taxi_zones", "location_id"),
    ("trips", "do_location_id", "taxi_zones", "location_id"),
    ("accident_places", "num_acc", "accident_characteristics", "num_acc"),
    ("accident_vehicles", "num_acc", "accident_characteristics", "num_acc"),
    ("accident_persons", "num_acc", "accident_characteristics", "num_acc"),
    ("accident_persons", "id_vehicule", "accident_vehicles", "id_vehicule"),
    ("station_status", "station_id", "station_information", "station_id"),
]


def link_report(referring: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """One row: all rows of ``referring``, those without a key, those whose key ``target`` never
    holds, and how many such keys there are. Rows are counted per key before they are joined, so
    a frequent key is one row there."""
    keys = referring.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    known = target.select(F.col(target_column).alias("key"), F.lit(True).alias("known")).distinct()
    orphan = F.col("key").isNotNull() & F.col("known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    return keys.join(known, "key", "left").agg(
        total(F.lit(True)).alias("total_rows"),
        total(F.col("key").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    )


def run_reference_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for every link between the project's tables, named by its referring column."""

    def table(name: str) -> DataFrame:
        found = read_table(spark, tables_dir, name)
        return flatten_station_status(found) if name == "station_status" else found

    reports = [
        link_report(table(name), column, table(target), target_column).select(F.lit(f"{name}.{column}").alias("link"), "*")
        for name, column, target, target_column in LINKS
    ]
    return reduce(DataFrame.unionByName, reports)


def _link_sql(name: str, column: str, target: str, target_column: str) -> str:
    rows = "(SELECT unnest(data.stations).station_id AS station_id FROM station_status)" if name == "station_status" else name
    orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL)"
    return f"""SELECT '{name}.{column}' AS link, count(*) AS total_rows, count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({orphan}) AS orphan_rows, count(DISTINCT {column}) FILTER ({orphan}) AS orphan_keys FROM {rows}"""


REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_link_sql(*link) for link in LINKS)
