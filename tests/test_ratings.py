"""Ratings: silver cleaning and the gold analyses, against SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import ratings as R
from tests.oracle import assert_same_rows, duck

ORACLE_CASES = [
    (R.run_clean_ratings, R.CLEAN_RATINGS_SQL),
    (R.run_clean_movies, R.CLEAN_MOVIES_SQL),
    (R.run_cleaning_audit, R.CLEANING_AUDIT_SQL),
    (R.run_top_rated_movies, R.TOP_RATED_MOVIES_SQL),
    (R.run_movie_popularity, R.MOVIE_POPULARITY_SQL),
    (R.run_top_movies_per_genre, R.TOP_MOVIES_PER_GENRE_SQL),
    (R.run_movie_genres, R.MOVIE_GENRES_SQL),
    (R.run_genre_popularity, R.GENRE_POPULARITY_SQL),
    (R.run_user_rating_stats, R.USER_RATING_STATS_SQL),
    (R.run_movie_vote_counts, R.MOVIE_VOTE_COUNTS_SQL),
    (R.run_rating_key_skew, R.RATING_KEY_SKEW_SQL),
    (R.run_salted_ratings_movies_join, R.SALTED_RATINGS_MOVIES_JOIN_SQL),
    (R.run_ratings_silver_by_year, R.RATINGS_SILVER_BY_YEAR_SQL),
    (R.run_profile_rating_columns, R.PROFILE_RATING_COLUMNS_SQL),
    (R.run_user_genre_affinity, R.USER_GENRE_AFFINITY_SQL),
]


@pytest.mark.parametrize("run, sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, tables, run, sql):
    assert_same_rows(run(spark, tables), duck(tables, sql))


def test_odd_tables_match_sql(spark):
    import os

    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    for run, sql in ORACLE_CASES[:6]:
        assert_same_rows(run(spark, odd), duck(odd, sql))


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, rated_at bigint")


def test_validity_rules(spark):
    rows = [(1, i, r, 10) for i, r in enumerate([0.5, 3.3, 5.0, 0.49, 5.01, float("nan"), None])]
    rows += [(2, 1, 3.0, t) for t in (1, 0, -1, None)]
    got = R.clean_ratings(_ratings(spark, rows)).collect()
    assert sorted((r.user_id, r.movie_id) for r in got) == [(1, 0), (1, 1), (1, 2), (2, 1)]


def test_latest_rating_wins_then_highest(spark):
    rows = [(1, 1, 2.0, 5), (1, 1, 4.0, 9), (1, 1, 1.0, 9), (1, 1, 4.0, 9), (2, 2, 3.0, 1)]
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in R.clean_ratings(_ratings(spark, rows)).collect()}
    assert got == {(1, 1): (4.0, 9), (2, 2): (3.0, 1)}


def test_complete_movie_row_wins(spark):
    movies = spark.createDataFrame(
        [(1, None, "Drama"), (1, "B", "Drama"), (1, "A", None), (1, "b", "Drama"), (2, "X", "")],
        "movie_id int, title string, genres string",
    )
    got = sorted(tuple(r) for r in R.clean_movies(movies).collect())
    assert got == [(1, "B", "Drama"), (2, "X", "")]


def test_rounding_ranks_and_threshold(spark):
    # item 1: 20 ratings summing to 89.5 -> mean 4.475 -> 4.48; item 2: 19 votes, excluded
    rows = [(u, 1, 4.5, 1) for u in range(19)] + [(19, 1, 4.0, 1)]
    rows += [(u, 2, 5.0, 1) for u in range(19)]
    movies = spark.createDataFrame([(1, "One", "A")], "movie_id int, title string, genres string")
    got = R.top_rated_movies(_ratings(spark, rows), movies).collect()
    assert [(r.movie_id, r.mean_rating, r.votes, r.rank) for r in got] == [(1, 4.48, 20, 1)]


def test_per_genre_rules(spark):
    pop = spark.createDataFrame(
        [(i, f"t{i}", "G", 4.0, 10) for i in range(1, 7)]
        + [(7, "one vote", "G|G", 5.0, 1), (8, "no genres", None, 5.0, 3), (9, "empty", "", 1.0, 2)],
        "movie_id int, title string, genres string, mean_rating double, votes bigint",
    )
    got = R.top_movies_per_genre(pop).collect()
    g = sorted((r.genre, r.rank, r.movie_id) for r in got)
    assert g == [("", 1, 9), ("G", 1, 7), ("G", 2, 7), ("G", 3, 1), ("G", 4, 2), ("G", 5, 3)]


def test_unknown_movie_keeps_null_title(spark):
    ratings = _ratings(spark, [(1, 42, 4.0, 1), (2, 42, 3.0, 1)])
    movies = spark.createDataFrame([(1, "x", "A")], "movie_id int, title string, genres string")
    pop = R.movie_popularity(ratings, movies).collect()
    assert [(r.movie_id, r.title, r.votes, r.raters, r.rank) for r in pop] == [(42, None, 2, 2, 1)]
    assert R.top_movies_per_genre(R.movie_popularity_unranked(ratings, movies)).count() == 0


def test_rank_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(7)
    from strata.operators.ranking import rank_rows

    got = rank_rows(df, [F.col("k").desc(), F.col("id").asc()]).orderBy("rank").collect()
    expect = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.rank for r in got] == list(range(1, 5001))
    assert [(r.k, r.id) for r in got] == expect


def test_salted_join_equals_plain_join_on_skewed_key(spark):
    # 90 % of the rows share one key
    facts = spark.createDataFrame(
        [(i, 7 if i % 10 else i % 50, 1.0, 1) for i in range(2000)] + [(1, None, 2.0, 3)] * 3,
        "user_id int, movie_id int, rating float, rated_at bigint",
    )
    dim = spark.createDataFrame([(7, "seven", "A"), (10, "ten", "B")], "movie_id int, title string, genres string")
    salted = R.salted_ratings_movies_join(facts, dim, 0.01, 8)
    plain = facts.join(dim, "movie_id", "left").select(*salted.columns)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert salted.count() == facts.count()


def test_repartition_by_user(spark, tables):
    out = R.run_ratings_repartition_by_user(spark, tables)
    assert out.rdd.getNumPartitions() == 16
    per_user = out.groupBy("user_id").agg(F.count_distinct("partition_id").alias("n"))
    assert per_user.where("n > 1").count() == 0
    assert_same_rows(out.drop("partition_id"), duck(tables, R.CLEAN_RATINGS_SQL))


def test_approx_raters_within_bounds(spark, tables):
    got = R.run_approx_raters_per_movie(spark, tables)
    exact = duck(
        tables,
        "SELECT movie_id, count(DISTINCT user_id) AS exact, count(*) AS votes FROM ratings "
        "WHERE movie_id IS NOT NULL GROUP BY movie_id",
    )
    merged = got.toPandas().merge(exact, on="movie_id")
    assert len(merged) == len(exact) == got.count()
    assert (merged.votes_x == merged.votes_y).all()
    assert ((merged.raters_estimate - merged.exact).abs() <= 0.1 * merged.exact).all()


def test_one_user_twice_counts_two_votes_one_rater(spark):
    ratings = _ratings(spark, [(1, 5, 4.0, 1), (1, 5, 3.0, 2)])
    movies = spark.createDataFrame([(5, "Five", "A")], "movie_id int, title string, genres string")
    row = R.movie_popularity_unranked(ratings, movies).first()
    assert (row.votes, row.raters, row.popularity) == (2, 1, 2)


def test_rounded_mean_ties_break_on_votes(spark):
    # movie 1: mean 4.434 over 20 votes -> 4.43; movie 2: mean 4.426 over 30 votes -> 4.43
    rows = [(u, 1, 4.5, 1) for u in range(19)] + [(19, 1, 3.18, 1)]
    rows += [(u, 2, 4.5, 1) for u in range(29)] + [(29, 2, 2.28, 1)]
    movies = spark.createDataFrame([(1, "a", "G"), (2, "b", "G")], "movie_id int, title string, genres string")
    got = [(r.movie_id, r.mean_rating, r.rank) for r in R.top_rated_movies(_ratings(spark, rows), movies).orderBy("rank").collect()]
    assert got[0][1] == got[1][1] == 4.43
    assert [g[0] for g in got] == [2, 1]


def test_single_rating_has_no_deviation(spark):
    row = R.user_rating_stats(_ratings(spark, [(9, 1, 5.0, 1)])).first()
    assert row.votes == 1 and row.stddev_rating is None and row.mean_rating == 5.0


def test_audit_of_empty_input_is_zero_percent(spark):
    from strata.operators.quality import cleaning_audit

    empty = _ratings(spark, [])
    row = cleaning_audit(empty, R.clean_ratings(empty)).first()
    assert (row.rows_before, row.rows_after, row.rows_removed, row.pct_removed) == (0, 0, 0, 0.0)


def test_distributed_ranks_match_sql(spark, tables):
    r = R.clean_ratings(R.read_table(spark, tables, "ratings"))
    m = R.clean_movies(R.read_table(spark, tables, "movies"))
    assert_same_rows(R.top_rated_movies(r, m), duck(tables, R.TOP_RATED_MOVIES_SQL))
    assert_same_rows(R.movie_popularity(r, m), duck(tables, R.MOVIE_POPULARITY_SQL))
