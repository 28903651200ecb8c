"""Round trips through files, the upsert, the band variants and the ALS model."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.bands import rating_band_variants
from strata.plans import ratings as R
from strata.plans import durations, recommend
from strata.plans.trips import run_trips_format_conversion
from strata.sources import ingest
from strata.sources.files import read_table, write_csv
from strata.sources.upsert import create_partitioned_table, upsert
from tests.oracle import assert_same_rows, duck


def test_movies_csv_roundtrip(spark, tables):
    assert_same_rows(ingest.run_movies_csv_roundtrip(spark, tables), duck(tables, ingest.MOVIES_CSV_ROUNDTRIP_SQL))


def test_csv_keeps_tricky_text(spark, scratch):
    # made-up titles with quotes, commas, pipes, accents and surrounding spaces
    rows = [(1, ' "Quoted", title ', "a||b"), (2, "", None), (3, None, ""), (4, "Amélie | 2", "(no genres listed)")]
    df = spark.createDataFrame(rows, "movie_id int, title string, genres string")
    write_csv(df, scratch, single_file=True)
    assert sorted(map(tuple, ingest.read_movies_csv(spark, scratch).collect()), key=lambda r: r[0]) == rows


def test_format_conversion_reads_back_every_copy(spark, tables_small):
    got = {(r.format, r.codec): r for r in run_trips_format_conversion(spark, tables_small).collect()}
    clean = duck(tables_small, "SELECT count(*) AS n FROM (SELECT DISTINCT * FROM trips WHERE "
                 "tpep_pickup_datetime >= TIMESTAMP '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP '2025-07-01' "
                 "AND tpep_dropoff_datetime > tpep_pickup_datetime "
                 "AND tpep_dropoff_datetime - tpep_pickup_datetime <= INTERVAL 24 HOURS "
                 "AND trip_distance > 0 AND trip_distance <= 500 AND fare_amount >= 0 AND total_amount >= 0)").n[0]
    assert set(got) == {("parquet", "snappy"), ("parquet", "zstd"), ("orc", "zlib"), ("json", "gzip"), ("csv", "gzip")}
    assert all(r.rows == clean and r.bytes > 0 for r in got.values())


def test_band_variants_agree(spark, tables):
    out = rating_band_variants(R.clean_ratings(read_table(spark, tables, "ratings")))
    per_variant = {r.variant: r["count"] for r in out.groupBy("variant").count().collect()}
    n = duck(tables, f"SELECT count(*) AS n FROM ({R.CLEAN_RATINGS_SQL})").n[0]
    assert per_variant == {"native": n, "udf": n, "vectorized": n}
    disagree = out.groupBy("user_id", "movie_id").agg(F.count_distinct("band").alias("b")).where("b <> 1")
    assert disagree.count() == 0
    edges = spark.createDataFrame([(1, 1, 2.49), (1, 2, 2.5), (1, 3, 3.99), (1, 4, 4.0)], "user_id int, movie_id int, rating float")
    got = {(r.variant, r.movie_id): r.band for r in rating_band_variants(edges).collect()}
    for v in ("native", "udf", "vectorized"):
        assert [got[(v, m)] for m in (1, 2, 3, 4)] == ["low", "medium", "medium", "high"]


def test_upsert_latest_wins_and_moves_partition(spark):
    schema = "user_id int, movie_id int, rating float, rated_at bigint, year int"
    start = spark.createDataFrame([(1, 1, 3.0, 100, 2019), (2, 2, 4.0, 200, 2019), (3, 3, 1.0, 300, 2020)], schema)
    table = "upsert_probe"
    create_partitioned_table(start, table, "year")
    changes = spark.createDataFrame(
        [(1, 1, 5.0, 900, 2021), (2, 2, 1.0, 50, 2018), (4, 4, 2.0, 10, 2020), (4, 4, 3.0, 10, 2020)], schema
    )
    keys, version = ["user_id", "movie_id"], ["rated_at", "rating"]
    after = upsert(spark, table, changes, keys, version, "year")
    expect = [(1, 1, 5.0, 900, 2021), (2, 2, 4.0, 200, 2019), (3, 3, 1.0, 300, 2020), (4, 4, 3.0, 10, 2020)]
    assert sorted(map(tuple, after.collect())) == expect
    again = upsert(spark, table, changes, keys, version, "year")
    assert sorted(map(tuple, again.collect())) == expect
    assert again.where("year = 2018").count() == 0


@pytest.mark.parametrize("tables_fixture", ["tables_small"])
def test_als_recommendations_are_unseen_and_ranked(spark, request, tables_fixture):
    tables_dir = request.getfixturevalue(tables_fixture)
    ratings = R.clean_ratings(read_table(spark, tables_dir, "ratings"))
    recs = recommend.recommend_unseen(recommend.train_als(ratings), ratings).cache()
    assert recs.join(ratings, ["user_id", "movie_id"]).count() == 0
    assert recs.groupBy("user_id").agg(F.count_distinct("movie_id").alias("d"), F.count("*").alias("n")).where("d <> n").count() == 0
    users = ratings.select("user_id").distinct().count()
    movies = ratings.select("movie_id").distinct().count()
    full = recs.groupBy("user_id").count()
    assert full.count() == users
    short = full.where("count < 10").join(ratings.groupBy("user_id").agg(F.count("*").alias("r")), "user_id")
    assert short.where(F.col("count") + F.col("r") < movies).count() == 0
    pdf = recs.toPandas().sort_values(["user_id", "slot"])
    assert (pdf.groupby("user_id").score.apply(lambda s: bool(np.all(np.diff(s.to_numpy()) <= 1e-6)))).all()
    recs.unpersist()


def test_als_learns_planted_taste(spark):
    # made-up ratings drawn from a planted rank-2 taste model
    rng = np.random.default_rng(7)
    users, items = rng.normal(size=(60, 2)), rng.normal(size=(80, 2))
    rows = []
    for u in range(60):
        for i in rng.choice(80, size=40, replace=False):
            rows.append((u, int(i), float(np.clip(3 + users[u] @ items[i], 0.5, 5.0))))
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    out = recommend.holdout_rmse(ratings).first()
    assert out.test_rows > 0 and np.isfinite(out.rmse) and out.rmse < out.baseline_rmse


def test_als_holdout_on_tables(spark, tables_small):
    out = recommend.run_als_holdout_rmse(spark, tables_small).first()
    assert out.test_rows > 0 and np.isfinite(out.rmse)


def test_recommendations_equal_brute_force_over_all_blocks(spark, monkeypatch):
    # made-up factors, some of them 0
    rng = np.random.default_rng(5)
    users, movies = rng.normal(size=(70, 4)).round(3), rng.normal(size=(300, 4)).round(3) * rng.exponential(size=(300, 1)).round(3)
    users[3] = 0
    schema = "id int, features array<float>"
    model = SimpleNamespace(
        userFactors=spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], schema),
        itemFactors=spark.createDataFrame([(1000 + m, v.tolist()) for m, v in enumerate(movies)], schema),
    )
    rated = {u: set((1000 + rng.choice(300, size=295 if u == 7 else 1 + u, replace=False)).tolist()) for u in range(70)}
    ratings = spark.createDataFrame([(u, m) for u in rated for m in rated[u]], "user_id int, movie_id int")
    for name, size in {"USER_BLOCK": 20, "MOVIE_BLOCK": 90, "USERS_AT_ONCE": 8}.items():
        monkeypatch.setattr(recommend, name, size)
    got = {}
    for r in recommend.recommend_unseen(model, ratings, k=10, mean=3.0).orderBy("user_id", "slot").collect():
        got.setdefault(r.user_id, []).append((r.slot, r.movie_id, r.score))
    scores = 3 + users @ movies.T
    for u in range(70):
        best = sorted((-scores[u, m], 1000 + m) for m in range(300) if 1000 + m not in rated[u])[:10]
        assert [slot for slot, _, _ in got[u]] == list(range(1, len(best) + 1))
        assert [m for _, m, _ in got[u]] == [m for _, m in best]
        assert np.allclose([s for _, _, s in got[u]], [-s for s, _ in best], atol=1e-4)


def test_trips_of_a_busy_zone_are_learned_from_in_many_tasks(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, rows):
        raise Seen(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])

    monkeypatch.setattr(durations.GBTRegressor, "fit", fit)
    # made-up trips, nine in ten of them from and to zone 1
    zone = F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id") % 50).cast("int")
    start = F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id")).cast("timestamp_ntz")
    trips = spark.range(0, 8000, numPartitions=8).select(
        start.alias("tpep_pickup_datetime"), (start + F.expr("interval 9 minutes")).alias("tpep_dropoff_datetime"),
        F.lit(2.0).alias("trip_distance"), zone.alias("pu_location_id"), zone.alias("do_location_id"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}  # as if the tables were large
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        with pytest.raises(Seen) as seen:
            durations.duration_errors(trips)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert seen.value.args[0] == 1000
