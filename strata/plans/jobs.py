"""Whole bronze -> silver -> gold jobs, one per domain.

Each job takes the locations of its raw input and an output folder, reads the input
under declared schemas, writes silver, re-reads silver (so lineage is cut and every
analysis starts from the stored table), writes the gold tables, and returns one row per
written table with its row count. Every write replaces its target, so a rerun on the
same input gives the same tables and counts. Missing input fails with
``FileNotFoundError`` naming the path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.expressions import epoch_seconds_to_ntz
from strata.operators.layout import materialized
from strata.operators.quality import flag_failures
from strata.plans import accidents as A
from strata.plans import drives as D
from strata.plans import ratings as R
from strata.plans import sales as S
from strata.plans import stations as ST
from strata.plans import trips as TR
from strata.plans.station_history import fill_by_version, read_changes, record_delivery, station_versions
from strata.plans.trip_summaries import read_summaries, report_periods, store_days
from strata.sources import ingest, schemas
from strata.sources.files import read_parquet, write_parquet

def _counted(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed lazily by Spark."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_small(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small aggregate gold table as one Parquet file and re-read it."""
    path = f"{folder}/gold/{name}.parquet"
    write_parquet(df, path, single_file=True)
    return read_parquet(df.sparkSession, path)


def _write_large(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a gold table that grows with the input (one row per sale, ...) in parallel."""
    path = f"{folder}/gold/{name}.parquet"
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path)


# --------------------------------------------------------------------------- ratings


def ratings_job(spark: SparkSession, ratings_csv: str, movies_csv: str, out: str) -> DataFrame:
    """Raw rating and movie CSV exports to silver Parquet to the three gold results.

    Silver ratings are kept computed while gold 1 and gold 2 read them; gold 3 (best per
    genre) is computed from the stored gold 2, so the per-movie aggregation runs once.
    """
    raw_ratings = ingest.read_ratings_csv(spark, ratings_csv)
    raw_movies = ingest.read_movies_csv(spark, movies_csv)
    write_parquet(R.clean_ratings(raw_ratings), f"{out}/silver/ratings")
    write_parquet(R.clean_movies(raw_movies), f"{out}/silver/movies")
    ratings = read_parquet(spark, f"{out}/silver/ratings")
    movies = read_parquet(spark, f"{out}/silver/movies")

    gold = f"{out}/gold"
    with materialized(ratings) as shared:
        top = R.export_ranked_gold(
            R.top_rated_unranked(shared, movies), R.top_rated_order(), R.TOP_RATED_COLUMNS, gold, "top_rated"
        )
        popularity = R.export_ranked_gold(
            R.movie_popularity_unranked(shared, movies), R.popularity_order(), R.POPULARITY_COLUMNS, gold, "popularity"
        )
    per_genre = R.export_gold(R.top_movies_per_genre(popularity), gold, "top_per_genre")
    return _counted(
        spark,
        {
            "raw_ratings": raw_ratings,
            "raw_movies": raw_movies,
            "silver_ratings": ratings,
            "silver_movies": movies,
            "gold_top_rated": top,
            "gold_popularity": popularity,
            "gold_top_per_genre": per_genre,
        },
    )


# --------------------------------------------------------------------------- accidents

ACCIDENT_SILVER = {
    "accident_characteristics": "silver_characteristics",
    "accident_places": "silver_places",
    "accident_vehicles": "silver_vehicles",
    "accident_persons": "silver_persons",
}


def accident_year(table: DataFrame) -> DataFrame:
    """Add ``year``: the accident year, the first four digits of ``num_acc``."""
    return table.withColumn("year", F.substring(F.col("num_acc").cast("string"), 1, 4).try_cast("int"))


def accidents_job(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Four ``;``-separated Latin-1 files to typed silver partitioned by accident year, one
    joined person table written once, and five gold analyses read from it."""
    silver = {}
    for table, name in ACCIDENT_SILVER.items():
        raw = ingest.read_accident_csv(spark, files[table], table)
        if table == "accident_characteristics":
            raw = ingest.with_coordinates(raw)
        write_parquet(accident_year(raw), f"{out}/silver/{name}", partition_by=["year"])
        silver[name] = read_parquet(spark, f"{out}/silver/{name}").drop("year")
    chars, places = silver["silver_characteristics"], silver["silver_places"]
    vehicles, persons = silver["silver_vehicles"], silver["silver_persons"]

    write_parquet(A.accident_join(chars, places, vehicles, persons), f"{out}/silver/joined")
    joined = read_parquet(spark, f"{out}/silver/joined")
    gold = {
        "gold_severity_by_weather": _write_small(A.severity_by_weather(joined), out, "severity_by_weather"),
        "gold_by_hour_day": _write_small(A.accidents_by_hour_day(chars), out, "by_hour_day"),
        "gold_department_ranking": _write_small(A.department_ranking(chars), out, "department_ranking"),
        "gold_road_user_profiles": _write_small(A.road_user_profiles(chars, persons), out, "road_user_profiles"),
        "gold_crosstab": _write_small(A.accident_crosstab(joined), out, "crosstab"),
    }
    return _counted(spark, {**silver, "silver_joined": joined, **gold})


# --------------------------------------------------------------------------- property sales

SALE_LINE_SCHEMA = T.StructType(
    [f for f in schemas.PROPERTY_SALES.fields]
    + [T.StructField("sale_date", T.DateType()), T.StructField("year", T.IntegerType())]
)


def sales_job(spark: SparkSession, sales_folder: str, out: str) -> DataFrame:
    """Gzipped sale CSV files to typed lines partitioned by department, then the
    per-sale, price-per-m², locality and trend gold tables."""
    lines = S.cast_property_sales(ingest.read_property_sales_csv(spark, sales_folder))
    write_parquet(lines, f"{out}/silver/sale_lines", partition_by=["code_departement"])
    silver = read_parquet(spark, f"{out}/silver/sale_lines", schema=SALE_LINE_SCHEMA)

    mutations = _write_large(S.sales_per_mutation(silver), out, "mutations")
    prices = _write_large(S.price_per_area(mutations), out, "price_per_area")
    gold = {
        "gold_mutations": mutations,
        "gold_price_per_area": prices,
        "gold_price_by_locality": _write_small(S.price_by_locality(prices), out, "price_by_locality"),
        "gold_price_trend": _write_small(S.price_trend(prices), out, "price_trend"),
    }
    return _counted(spark, {"silver_sale_lines": silver, **gold})


# --------------------------------------------------------------------------- taxi trips


def trips_job(spark: SparkSession, monthly_folder: str, zones: DataFrame, out: str) -> DataFrame:
    """Monthly trip files to quarantine plus silver (partitioned by pickup year and month),
    then the hourly revenue, zone tip, weekday duration and busiest-route gold tables.
    ``zones`` is the zone lookup, from ``read_taxi_zones_csv`` or a table."""
    raw = ingest.read_monthly_trips(spark, monthly_folder)
    write_parquet(TR.quarantine(raw), f"{out}/quarantine/trips")
    TR.write_silver_trips(TR.clean_trips(raw), f"{out}/silver/trips")
    quarantined = read_parquet(spark, f"{out}/quarantine/trips")
    silver = read_parquet(spark, f"{out}/silver/trips").drop("year", "month")
    gold = {
        "gold_revenue_by_hour": _write_small(TR.revenue_by_hour(silver), out, "revenue_by_hour"),
        "gold_tip_by_zone": _write_small(TR.tip_by_zone(silver, zones), out, "tip_by_zone"),
        "gold_duration_by_weekday": _write_small(TR.duration_by_weekday(silver), out, "duration_by_weekday"),
        "gold_top_routes": _write_small(TR.top_routes(silver, zones), out, "top_routes"),
    }
    return _counted(spark, {"silver_trips": silver, "quarantine_trips": quarantined, **gold})


def load_trip_month(spark: SparkSession, delivery: str, out: str, month: date) -> None:
    """Replace one month of silver trips by the clean trips of its file.

    Trips of other months, which published files do contain, go to quarantine with the invalid ones,
    so that a read of one month finds all that silver has of it. Only the month's own folders are
    written, so loading a file again changes nothing, and a corrected file without trips empties its month.
    """
    trips = ingest.read_monthly_trips(spark, delivery)
    rules = TR.trip_rules() | {"pickup_in_file_month": F.trunc(F.to_date("tpep_pickup_datetime"), "month") == F.lit(month)}
    folder = f"year={month.year}/month={month.month}"
    write_parquet(trips.where(TR.all_rules_pass(rules)).distinct(), f"{out}/silver/{folder}")
    write_parquet(flag_failures(trips, rules).where(F.size("failed_rules") > 0), f"{out}/quarantine/{folder}")


def trip_deliveries_job(spark: SparkSession, deliveries: Iterable[tuple[date, str]], out: str) -> DataFrame:
    """Load monthly trip files in order of arrival, corrections included; returns the load log:
    silver rows of the month and of the whole table after each load."""
    try:
        months = read_parquet(spark, f"{out}/silver").groupBy(F.make_date("year", "month", F.lit(1)).alias("start")).count()
        rows = {r["start"]: r["count"] for r in months.collect()}
    except FileNotFoundError:
        rows = {}
    log = []
    for load, (month, path) in enumerate(deliveries, 1):
        load_trip_month(spark, path, out, month)
        rows[month] = read_parquet(spark, f"{out}/silver/year={month.year}/month={month.month}").count()
        log.append((load, month, rows[month], sum(rows.values())))
    return spark.createDataFrame(log, "load int, month date, month_rows bigint, total_rows bigint")


def trip_summaries_job(spark: SparkSession, deliveries: Iterable[DataFrame], out: str) -> DataFrame:
    """Store a summary of each day of the trips delivered, then report days, months and years from these alone.

    A delivery has all clean trips of its days.
    """
    summaries = f"{out}/silver/trip_days"
    for trips in deliveries:
        store_days(trips, summaries)
    return _write_small(report_periods(read_summaries(spark, summaries)), out, "trip_periods")


# --------------------------------------------------------------------------- bike stations


def stations_job(spark: SparkSession, status_folder: str, information: str, out: str) -> DataFrame:
    """Both station feeds to silver stations, silver reports (partitioned by report date) and
    quarantined reports, then availability, turnover and empty spells."""
    write_parquet(ingest.read_station_information_json(spark, information), f"{out}/silver/stations")
    stations = read_parquet(spark, f"{out}/silver/stations")
    with materialized(ST.flatten_station_status(ingest.read_station_status_json(spark, status_folder))) as flat:
        day = epoch_seconds_to_ntz("last_reported").cast("date")
        write_parquet(ST.usable_reports(flat).withColumn("report_date", day), f"{out}/silver/reports", partition_by=["report_date"])
        write_parquet(ST.unusable_reports(flat), f"{out}/quarantine/reports")
        availability = _write_small(ST.station_availability(flat, stations), out, "availability")
    reports = read_parquet(spark, f"{out}/silver/reports").drop("report_date")
    return _counted(
        spark,
        {
            "silver_stations": stations,
            "silver_reports": reports,
            "quarantine_reports": read_parquet(spark, f"{out}/quarantine/reports"),
            "gold_availability": availability,
            "gold_turnover": _write_large(ST.turnover(reports), out, "turnover"),
            "gold_empty_spells": _write_large(ST.empty_spells(reports, stations), out, "empty_spells"),
        },
    )


def station_history_job(spark: SparkSession, deliveries: Iterable[tuple[datetime, DataFrame]], reports: DataFrame, out: str) -> DataFrame:
    """Record each delivery of station details in turn, then judge every report by the details valid at its time."""
    history = f"{out}/silver/station_changes"
    for at, stations in deliveries:
        record_delivery(stations, history, at)
    versions = station_versions(read_changes(spark, history))
    return _write_large(fill_by_version(versions, reports), out, "station_versions")


# --------------------------------------------------------------------------- disk drives


def drives_job(spark: SparkSession, reports_folder: str, out: str) -> DataFrame:
    """Daily CSV reports to one silver row per drive and day (partitioned by month), then
    failure rates, the fleet per day and how well reallocated sectors foretell failures."""
    days = D.drive_days(ingest.read_drive_csv(spark, reports_folder))
    write_parquet(days.withColumn("month", F.date_format("date", "yyyy-MM")), f"{out}/silver/drive_days", partition_by=["month"])
    silver = read_parquet(spark, f"{out}/silver/drive_days").drop("month")
    gold = {
        "gold_failure_rates": _write_small(D.drive_failure_rates(silver), out, "failure_rates"),
        "gold_fleet_daily": _write_small(D.fleet_daily(silver), out, "fleet_daily"),
        "gold_warning_signs": _write_small(D.warning_signs(silver), out, "warning_signs"),
    }
    return _counted(spark, {"silver_drive_days": silver, **gold})
