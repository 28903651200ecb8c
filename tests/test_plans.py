"""Physical plans: pushdown, broadcast lookups, per-group limits, distributed ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.ranking import rank_rows
from strata.operators.stats import key_skew_profile
from strata.plans import ratings as R
from strata.plans import trips as T
from strata.sources.files import read_table
from tests.plans import plan_text


def test_rating_filters_reach_the_scan(spark, tables):
    plan = plan_text(R.valid_ratings(read_table(spark, tables, "ratings")), "simple")
    assert "GreaterThan(rated_at,0)" in plan and "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ReadSchema: struct<user_id:int,movie_id:int,rating:float,rated_at:bigint>" in plan


def test_trip_rules_reach_the_scan_and_prune_columns(spark, tables):
    clean = T.clean_trips(read_table(spark, tables, "trips"))
    plan = plan_text(clean, "simple")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-07-01T00:00)" in plan
    assert "LessThanOrEqual(trip_distance,500.0)" in plan
    narrow = plan_text(T.revenue_by_hour(read_table(spark, tables, "trips")), "simple")
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double>" in narrow


def test_per_genre_limit_runs_before_the_shuffle(spark, tables):
    r = R.clean_ratings(read_table(spark, tables, "ratings"))
    m = R.clean_movies(read_table(spark, tables, "movies"))
    plan = plan_text(R.top_movies_per_genre(R.movie_popularity_unranked(r, m)), "simple")
    partial = plan.index("WindowGroupLimit [genre")
    assert "Partial" in plan[partial:].split("\n")[0] or plan.count("WindowGroupLimit") >= 2


def test_zone_lookup_is_broadcast(spark, tables):
    df = T.tip_by_zone(read_table(spark, tables, "trips"), read_table(spark, tables, "taxi_zones"))
    assert "BroadcastHashJoin" in plan_text(df, "simple")


def test_top_n_is_a_distributed_top_k(spark, tables):
    plan = plan_text(key_skew_profile(read_table(spark, tables, "ratings"), "movie_id", 20), "simple")
    assert "TakeOrderedAndProject" in plan


def test_global_rank_has_no_unpartitioned_window_over_the_data(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), "id")
    plan = plan_text(rank_rows(df, [F.col("k"), F.col("id")]), "simple")
    assert "Window [" not in plan.split("BroadcastExchange")[0]


def test_results_do_not_depend_on_partitioning(spark, tables):
    raw = read_table(spark, tables, "ratings")
    a = R.clean_ratings(raw)
    b = R.clean_ratings(raw.repartition(13, "rating"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent(spark, tables):
    once = R.clean_ratings(read_table(spark, tables, "ratings"))
    twice = R.clean_ratings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    movies = R.clean_movies(read_table(spark, tables, "movies"))
    assert R.clean_movies(movies).exceptAll(movies).count() == 0


def test_materialized_releases_its_cache(spark):
    from strata.operators.layout import materialized

    df = spark.range(0, 100).select((F.col("id") % 3).alias("k"))
    with materialized(df) as kept:
        assert kept.is_cached and kept.groupBy("k").count().count() == 3
    assert not kept.is_cached


def test_read_where_prunes_partitions(spark, scratch):
    from strata.sources.files import read_where, write_parquet

    df = spark.range(0, 60).select("id", (F.col("id") % 3).alias("part"))
    write_parquet(df, scratch, partition_by=["part"])
    got = read_where(spark, scratch, (F.col("part") == 1) & (F.col("id") > 30))
    plan = plan_text(got, "simple")
    assert "PartitionFilters: [isnotnull(part" in plan and "GreaterThan(id,30)" in plan
    assert sorted(r.id for r in got.collect()) == [i for i in range(31, 60) if i % 3 == 1]
