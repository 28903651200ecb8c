"""Summaries per day, surges, the home price index, station history and monthly trip files. All rows but the trip tables are made up."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans.jobs import trip_deliveries_job, trip_summaries_job
from strata.plans.price_index import matched_homes_price_index
from strata.plans.station_history import fill_by_version, read_changes, record_delivery, station_versions
from strata.plans.trip_summaries import store_days
from strata.plans.trip_surges import TRIP_SURGES_SQL, run_trip_surges, trip_surges
from strata.plans.trips import clean_trips
from strata.sources import schemas
from strata.sources.files import read_table
from tests.oracle import assert_same_rows, duck


def test_surges_match_sql(spark, tables):
    # Smaller tables have no surge.
    larger = f"{tables.rsplit('/', 1)[0]}/sf0.1"
    expected = duck(larger, TRIP_SURGES_SQL)
    assert len(expected)
    assert_same_rows(run_trip_surges(spark, larger), expected)


def test_surges_count_hours_without_trips(spark):
    """Four past Mondays at 8 with 2, 0, 2 and 0 trips in zone 1; zone 2 has no past."""
    monday = datetime(2025, 1, 6, 8, 30)
    rows = [(1, monday + timedelta(weeks=w)) for w in (0, 0, 2, 2)] + [(1, monday + timedelta(weeks=4))] * 5 + [(1, monday + timedelta(weeks=5))] * 4
    trips = spark.createDataFrame([*rows, *[(2, monday + timedelta(weeks=4))] * 5], "pu_location_id int, tpep_pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([(1, "Harbour")], "location_id long, zone string")
    found = trip_surges(trips, zones, datetime(2025, 1, 6), datetime(2025, 2, 3)).orderBy("pu_location_id").collect()
    at = datetime(2025, 2, 3, 8)
    assert [tuple(r) for r in found] == [(1, at, "Harbour", 5, 1.0, pytest.approx(math.sqrt(4 / 3))), (2, at, None, 5, 0.0, 0.0)]


def test_days_are_stored_one_by_one(spark, tables_small, tmp_path):
    trips = clean_trips(read_table(spark, tables_small, "trips")).cache()
    day = F.to_date("tpep_pickup_datetime")
    days = [row[0] for row in trips.select(day).distinct().orderBy(day).limit(3).collect()]
    whole = trip_summaries_job(spark, [trips.where(day.isin(days))], f"{tmp_path}/a").toPandas()
    parts = [trips.where(day == d) for d in [*days, days[1]]]
    assert_same_rows(trip_summaries_job(spark, parts, f"{tmp_path}/b"), whole)
    # A stored day is left as it is by loads of others: its folder keeps its file.
    kept = sorted((tmp_path / "b/silver/trip_days").glob(f"day={days[0]}/*.parquet"))
    store_days(parts[2], f"{tmp_path}/b/silver/trip_days")
    assert sorted((tmp_path / "b/silver/trip_days").glob(f"day={days[0]}/*.parquet")) == kept
    trips.unpersist()


SALES = "code_commune string, type_local string, rooms int, built_area double, sale_date date, id_mutation string, valeur_fonciere double"


def plain_index(sales: list[tuple]) -> dict[date, tuple]:
    """Least squares over all single pairs; quarters are linked to the first if its level is determined."""
    def quarter(d):
        return date(d.year, (d.month - 1) // 3 * 3 + 1, 1)

    kinds: dict[tuple, list] = {}
    for *kind, day, name, price in sales:
        kinds.setdefault(tuple(kind), []).append((day, name, price))
    pairs = [(quarter(a[0]), quarter(b[0]), math.log(b[2] / a[2])) for rows in kinds.values() for a, b in zip(sorted(rows), sorted(rows)[1:])]
    pairs = [p for p in pairs if p[0] != p[1]]
    quarters = sorted({q for p in pairs for q in p[:2]})
    design = np.array([[(q == b) - (q == a) for q in quarters[1:]] for a, b, _ in pairs], float)
    levels = [0.0, *np.linalg.lstsq(design, np.array([p[2] for p in pairs]), rcond=None)[0]]
    return {q: (sum(q in p[:2] for p in pairs), pytest.approx(100 * math.exp(v))) for q, v in zip(quarters, levels)}


def test_price_index_matches_least_squares(spark):
    rng = random.Random(4)
    days = [date(2020, 1, 1) + timedelta(rng.randrange(1400)) for _ in range(400)]
    sales = [(str(rng.randrange(5)), "Maison", rng.randrange(1, 4), 80.0 + rng.randrange(3), d, f"m{i}", rng.uniform(1e5, 4e5)) for i, d in enumerate(days)]
    found = matched_homes_price_index(spark.createDataFrame(sales, SALES)).collect()
    assert {r.quarter: (r.pairs, r.price_index) for r in found} == plain_index(sales)


def test_price_index_finds_a_planted_trend(spark):
    """Prices rise by 2 % a quarter while larger homes come to sell more; two late quarters are linked to no others."""
    sales = [
        (str(area), "Maison", 4, float(area), date(2020 + q // 4, q % 4 * 3 + 2, 1), f"{area}-{q}-{i}", area * 3000 * 1.02**q)
        for q in range(8) for area in (50, 100, 200) for i in range(1 + q * area // 100)
    ]
    sales += [("x", "Maison", 1, 9.0, date(2030, 1, 5), "x1", 10000.0), ("x", "Maison", 1, 9.0, date(2031, 1, 5), "x2", 20000.0)]
    found = {r.quarter: r.price_index for r in matched_homes_price_index(spark.createDataFrame(sales, SALES)).collect()}
    assert [found.pop(date(2020 + q // 4, q % 4 * 3 + 1, 1)) for q in range(8)] == pytest.approx([100 * 1.02**q for q in range(8)])
    assert found == {date(2030, 1, 1): None, date(2031, 1, 1): None}
    assert matched_homes_price_index(spark.createDataFrame([], SALES)).count() == 0


def test_station_history(spark, tmp_path):
    history = f"{tmp_path}/history"

    def load(day: int, capacities: dict[int, int | None]) -> list[tuple]:
        rows = [(s, None, f"s{s}", 0.0, 0.0, c, ["CARD"]) for s, c in capacities.items()]
        record_delivery(spark.createDataFrame(rows, schemas.STATION_INFORMATION), history, datetime(2025, 3, day))
        found = station_versions(read_changes(spark, history)).collect()
        return sorted((r.station_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.capacity) for r in found)

    load(1, {1: 10, 2: 20, 3: None})
    assert load(2, {1: 10, 2: 99}) == [(1, 1, None, 10), (2, 1, 2, 20), (2, 2, None, 99), (3, 1, 2, None)]
    # The second delivery comes again, corrected; then the third comes twice.
    load(2, {1: 10, 2: 25})
    expected = [(1, 1, None, 10), (2, 1, 2, 20), (2, 2, 4, 25), (2, 4, None, 20), (3, 1, 2, None), (3, 4, None, 0)]
    assert load(4, {1: 10, 2: 20, 3: 0}) == expected
    assert load(4, {1: 10, 2: 20, 3: 0}) == expected
    with pytest.raises(ValueError, match="loaded already"):
        load(2, {1: 10})

    at = int(datetime(2025, 3, 2).timestamp() - datetime(1970, 1, 1).timestamp())
    reports = spark.createDataFrame([(2, 5, at - 1), (2, 5, at), (2, 10, at + 1), (3, 1, at + 10**6)], "station_id long, num_bikes_available int, last_reported long")
    filled = fill_by_version(station_versions(read_changes(spark, history)), reports).where("reports > 0").collect()
    assert sorted((r.station_id, r.valid_from.day, r.reports, r.mean_fill_rate) for r in filled) == [(2, 1, 1, 0.25), (2, 2, 2, 0.3), (3, 4, 1, None)]


def test_trips_of_other_months_are_quarantined(spark, tables_small, tmp_path):
    trips = read_table(spark, tables_small, "trips")
    both = trips.where("tpep_pickup_datetime >= '2024-08-01' and tpep_pickup_datetime < '2024-10-01'")
    both.write.parquet(f"{tmp_path}/file")
    clean = clean_trips(both).where("tpep_pickup_datetime < '2024-09-01'")
    log = trip_deliveries_job(spark, [(date(2024, 8, 1), f"{tmp_path}/file")], f"{tmp_path}/out").first()
    assert log.month_rows == log.total_rows == clean.count() > 0
    strays = spark.read.parquet(f"{tmp_path}/out/quarantine").where(F.array_contains("failed_rules", "pickup_in_file_month"))
    assert strays.count() == both.where("tpep_pickup_datetime >= '2024-09-01'").count() > 0
