"""Accidents, trips, sales, stations and drives against SQL, on regular and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from strata.plans import durations
from strata.plans import sales as S
from strata.plans import trips as T
from tests.plans import plan_text
from tests.oracle import duck


def test_fill_defaults_keeps_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (2, None)], "passenger_count bigint, airport_fee double")
    got = T.fill_defaults(df, {"passenger_count": 1, "airport_fee": 0.0}).collect()
    assert got[0].passenger_count == 1 and got[0].airport_fee != got[0].airport_fee
    assert (got[1].passenger_count, got[1].airport_fee) == (2, 0.0)


def test_quarantine_lists_sorted_reasons(spark, tables):
    from strata.sources.files import read_table

    raw = read_table(spark, tables, "trips")
    q = T.quarantine(raw)
    counts = duck(tables, T.VALIDATE_TRIPS_SQL).set_index("rule").failed_rows
    assert q.count() == counts["any"]
    assert q.where(F.array_sort("failed_rules") != F.col("failed_rules")).count() == 0
    exploded = q.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in exploded} == {k: v for k, v in counts.items() if k not in ("any", "none") and v}


def test_pruned_read_plan_scans_one_month(spark, tables, scratch):
    T.write_silver_trips(T.clean_trips(T.read_table(spark, tables, "trips")), scratch)
    df = T.read_silver_month(spark, scratch, 2025, 3, F.col("fare_amount") > 50)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThan(fare_amount,50.0)]" in plan


def test_partition_values_stay_text(spark, tables):
    back = S.run_sales_by_department_partitioned(spark, tables)
    assert dict(back.dtypes)["code_departement"] == "string"
    assert back.where(F.col("code_departement") == "01").count() > 0


def _rank_error_ok(values, estimate, target, tol):
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    return below - tol <= target <= at_or_below + tol


def test_approx_quantiles_within_rank_error(spark, tables):
    from strata.sources.files import read_table

    clean = T.clean_trips(read_table(spark, tables, "trips"))
    est = {r.pu_location_id: r for r in T.approx_fare_quantiles_by_zone(clean).collect()}
    fares = {}
    for r in clean.select("pu_location_id", "fare_amount").collect():
        fares.setdefault(r.pu_location_id, []).append(r.fare_amount)
    for zone, values in fares.items():
        n = len(values)
        tol = max(1, 0.01 * n)
        assert est[zone].trips == n
        assert _rank_error_ok(values, est[zone].p50, 0.5 * n, tol)
        assert _rank_error_ok(values, est[zone].p90, 0.9 * n, tol)


def test_approx_median_price_within_rank_error(spark, tables):
    prices = S.run_price_per_area(spark, tables)
    est = {r.code_departement: r for r in S.approx_median_price_by_department(prices).collect()}
    groups = {}
    for r in prices.select("code_departement", "price_per_m2").collect():
        groups.setdefault(r.code_departement, []).append(r.price_per_m2)
    for dep, values in groups.items():
        n = len(values)
        assert est[dep].sales == n
        assert _rank_error_ok(values, est[dep].median_estimate, 0.5 * n, max(1, 0.01 * n))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicted_durations_beat_the_mean(spark, scale):
    row = durations.run_trip_duration_model(spark, f"{os.environ['TEST_DATA_DIR']}/{scale}").first()
    assert row.train_rows > row.test_rows > 0
    assert row.rmse < row.baseline_rmse
