"""Cases that one machine in UTC with tidy tables would not show. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.functions.expressions import micros_between
from strata.operators.joins import salted_left_join
from strata.plans import ratings, recommend, trips
from strata.plans.ratings import clean_ratings
from strata.sources.files import read_csv, read_table, write_parquet
from strata.sources.ingest import read_monthly_trips
from strata.sources.upsert import create_partitioned_table, upsert
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (ratings.run_movie_rating_trend, ratings.MOVIE_RATING_TREND_SQL),
        (ratings.run_rater_cohort_retention, ratings.RATER_COHORT_RETENTION_SQL),
        (trips.run_trip_payment_mix, trips.TRIP_PAYMENT_MIX_SQL),
    ],
)
def test_added_analyses_match_sql(spark, tables_small, run, sql):
    assert_same_rows(run(spark, tables_small), duck(tables_small, sql))


def test_quarantine_holds_the_rows_that_validation_counts(spark, tables_small):
    failed = {r.rule: r.failed_rows for r in trips.run_validate_trips(spark, tables_small).collect()}
    rows = trips.run_trip_quarantine(spark, tables_small)
    assert rows.count() == failed["any"] > 0
    by_rule = rows.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in by_rule} == {k: v for k, v in failed.items() if v and k not in ("any", "none")}


def test_gold_ranks_do_not_depend_on_the_order_of_writing(spark, tmp_path):
    df = spark.range(50).select(((F.col("id") * 7) % 50).alias("v")).repartition(5)
    got = ratings.export_ranked_gold(df, [F.col("v").desc()], ["rank", "v"], str(tmp_path), "gold")
    assert sorted((r["rank"], r.v) for r in got.collect()) == [(i + 1, 49 - i) for i in range(50)]


@pytest.mark.parametrize("kind", ["int", "string", "date"])
def test_upsert_keeps_every_key_also_in_the_null_partition(spark, kind):
    home = {"int": "1", "string": "it's", "date": "2024-02-29"}[kind]
    table = f"upsert_{uuid.uuid4().hex[:8]}"
    schema = "k int, version int, home string"

    def rows(values):
        return spark.createDataFrame(values, schema).withColumn("home", F.col("home").cast(kind))

    create_partitioned_table(rows([(1, 1, None), (2, 1, None), (3, 1, home)]), table, "home")
    try:
        upsert(spark, table, rows([(1, 2, None), (3, 2, None)]), ["k"], ["version"], "home")
        got = upsert(spark, table, rows([(4, 1, home)]), ["k"], ["version"], "home")
        assert sorted((r.k, r.version, None if r.home is None else str(r.home)) for r in got.collect()) == [
            (1, 2, None), (2, 1, None), (3, 2, None), (4, 1, home),
        ]
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_durations_ignore_the_summer_time_of_the_session(spark):
    times = [(dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 10)), (dt.datetime(2025, 3, 9, 4), dt.datetime(2025, 3, 9, 1)), (None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz").select(micros_between("a", "b").alias("d"))
        assert [r.d for r in df.collect()] == [40 * 60_000_000, -3 * 3_600_000_000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hot_and_null_keys_are_spread_over_tasks(spark):
    facts = spark.range(8_000).select(
        F.when(F.col("id") < 3_000, None).when(F.col("id") < 6_000, 7).otherwise(F.col("id")).cast("int").alias("k"), "id"
    )
    dim = spark.createDataFrame([(7, "seven"), (7, "again"), (6001, "other")], "k int, name string")
    joined = salted_left_join(facts, dim, "k", spark.createDataFrame([(7,)], "k int"), 8)
    assert sorted(map(str, joined.collect())) == sorted(map(str, facts.join(dim, "k", "left").select("k", "id", "name").collect()))
    tasks = joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 1_000


def test_partitioned_write_makes_few_files(spark, tmp_path):
    df = spark.range(16_000, numPartitions=16).withColumn("part", F.col("id") % 40)
    write_parquet(df, f"{tmp_path}/t", partition_by=["part"])
    assert len(list(Path(f"{tmp_path}/t").rglob("*.parquet"))) <= 60


def test_factor_model_beats_the_mean(spark, tables_small):
    row = recommend.holdout_rmse(clean_ratings(read_table(spark, tables_small, "ratings"))).first()
    assert row.rmse < row.baseline_rmse


def test_monthly_trips_take_published_names_and_reject_missing_columns(spark, tables_small, tmp_path):
    raw = read_table(spark, tables_small, "trips").limit(20)
    published = raw.withColumnsRenamed({"pu_location_id": "PULocationID", "do_location_id": "DOLocationID"})
    published.drop("cbd_congestion_fee").write.parquet(f"{tmp_path}/ok")
    got = read_monthly_trips(spark, f"{tmp_path}/ok")
    assert got.where("pu_location_id is null").count() == 0
    published.drop("tip_amount").write.parquet(f"{tmp_path}/bad")
    with pytest.raises(ValueError, match="tip_amount"):
        read_monthly_trips(spark, f"{tmp_path}/bad")


def test_line_breaks_inside_csv_values_survive(spark, tmp_path):
    (tmp_path / "m.csv").write_text('id,name\n1,"two\nlines"\n2,plain\n')
    from pyspark.sql.types import StructType

    got = read_csv(spark, str(tmp_path / "m.csv"), StructType.fromDDL("id int, name string"), multi_line=True)
    assert [(r["id"], r["name"]) for r in got.collect()] == [(1, "two\nlines"), (2, "plain")]
