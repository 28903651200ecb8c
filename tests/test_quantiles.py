"""Exact percentiles against numpy on skewed, tied and tiny groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.quantiles import _banded_percentiles, exact_percentiles

PROBS = {"p0": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "p100": 1.0}


def _expected(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: {name: float(np.percentile(np.array(vs), 100 * p)) for name, p in PROBS.items()} | {"n": len(vs)}
            for g, vs in groups.items()}


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_matches_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    rows = [("hot", float(x)) for x in rng.normal(50, 10, 20_000)]          # one group holds most rows
    rows += [("ties", float(x)) for x in rng.integers(0, 4, 3_000)]          # heavy ties
    rows += [("one", 7.5), ("two", 1.0), ("two", 2.0), (None, 3.0), (None, 5.0), ("nulls", None), ("nulls", 4.0)]
    rows += [(f"g{i}", float(x)) for i in range(200) for x in rng.exponential(3, 5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.asDict() for r in exact_percentiles(df, ["g"], "v", PROBS, accuracy).collect()}
    vals = df.select("g", F.col("v").alias("_v")).where("_v IS NOT NULL")
    banded = {r.g: r.asDict() for r in _banded_percentiles(vals, ["g"], PROBS, accuracy, finish_rows=50).collect()}
    assert set(banded) == set(got)
    for g in got:
        assert banded[g]["n"] == got[g]["n"]
        for name in PROBS:
            assert banded[g][name] == pytest.approx(got[g][name], rel=1e-12, abs=1e-12)
    exp = _expected(rows)
    assert set(got) == set(exp)
    for g, e in exp.items():
        assert got[g]["n"] == e["n"]
        for name in PROBS:
            assert got[g][name] == pytest.approx(e[name], rel=1e-12, abs=1e-12), (g, name)


def test_matches_spark_percentile(spark, tables):
    from strata.plans.trips import clean_trips
    from strata.sources.files import read_table

    trips = clean_trips(read_table(spark, tables, "trips")).where("fare_amount > 0").withColumn(
        "fpm", F.col("fare_amount") / F.col("trip_distance")
    )
    ours = exact_percentiles(trips, ["pu_location_id"], "fpm", {"q1": 0.25, "q3": 0.75})
    theirs = trips.groupBy("pu_location_id").agg(F.percentile("fpm", [0.25, 0.75]).alias("q"))
    joined = ours.join(theirs, "pu_location_id").select(
        (F.abs(F.col("q1") - F.col("q")[0]) + F.abs(F.col("q3") - F.col("q")[1])).alias("d")
    )
    assert joined.count() == ours.count() == theirs.count()
    assert joined.agg(F.max("d")).first()[0] < 1e-9


def test_narrowing_stops_at_a_tie_block(spark):
    # a third of the values are one flat fare; the median sits inside that block
    rng = np.random.default_rng(5)
    rows = [("z", 70.0)] * 4000 + [("z", float(x)) for x in rng.uniform(0, 140, 8000)]
    df = spark.createDataFrame(rows, "g string, v double")
    vals = df.select("g", F.col("v").alias("_v"))
    got = _banded_percentiles(vals, ["g"], {"median": 0.5, "q1": 0.25}, 100, finish_rows=10).first()
    values = np.array([v for _, v in rows])
    assert got.median == pytest.approx(float(np.percentile(values, 50)), abs=1e-12)
    assert got.q1 == pytest.approx(float(np.percentile(values, 25)), abs=1e-12)


def test_a_large_group_stays_spread_over_tasks(spark, monkeypatch):
    from strata.operators import quantiles

    seen = []

    def spread(vals, *args):
        seen.append(vals.select(F.spark_partition_id()).distinct().count())
        return _banded_percentiles(vals, *args)

    monkeypatch.setattr(quantiles, "_banded_percentiles", spread)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the tables were large
    try:
        df = spark.range(0, 20_001, numPartitions=8).select(F.lit("all").alias("g"), "id")
        assert exact_percentiles(df, ["g"], "id", {"median": 0.5}, accuracy=100).first()["median"] == 10_000
    finally:
        spark.conf.set(key, before)
    assert seen == [8]
