"""Bronze ingestion of the raw deliveries, each under its declared schema.

* ratings and movies: headed, comma-separated UTF-8 CSV exports;
* road accidents: four headed, semicolon-separated ISO-8859-1 (Latin-1) files with
  decimal-comma coordinates;
* property sales: one gzipped headed CSV per department;
* station status: one nested JSON document per poll, possibly indented;
* station reference feed: one nested JSON document;
* disk drives: one headed CSV file per day;
* taxi zones: one headed CSV file;
* taxi trips: monthly Parquet files whose later months gained a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.expressions import decimal_comma_to_double
from strata.sources import schemas
from strata.sources.files import (
    PathLike,
    load_checked_csv,
    read_csv,
    read_json_documents,
    read_parquet,
    read_table,
    write_csv,
)
from strata.workspace import run_folder

LATIN_1 = "ISO-8859-1"


def read_ratings_csv(spark: SparkSession, path: PathLike) -> DataFrame:
    """Ratings CSV: bad, empty or missing fields become NULL; every line is kept."""
    return read_csv(spark, path, schemas.RATINGS, keep_empty_strings=False)


def load_ratings_csv(spark: SparkSession, path: PathLike, out: str) -> tuple[DataFrame, DataFrame]:
    """Ratings files (in any folder below ``path``) stored under ``out``: the typed rows, and the lines that
    could not be read in full, with their file and what is wrong."""
    return load_checked_csv(spark, path, schemas.RATINGS, out, recursive=True)


def read_movies_csv(spark: SparkSession, path: PathLike) -> DataFrame:
    """Movies CSV with every text value intact (quotes, commas, spaces, empty strings)."""
    return read_csv(spark, path, schemas.MOVIES, multi_line=True)


def read_accident_csv(spark: SparkSession, path: PathLike, table: str) -> DataFrame:
    """One of the four accident files: ``;``-separated Latin-1 text under its schema."""
    return read_csv(spark, path, schemas.ACCIDENT_TABLES[table], sep=";", encoding=LATIN_1)


def with_coordinates(chars: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` parsed from the decimal-comma text columns."""
    return chars.withColumns(
        {"latitude": decimal_comma_to_double("lat"), "longitude": decimal_comma_to_double("long")}
    )


def read_property_sales_csv(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Every gzipped sale file under ``folder`` (one per department), codes kept as text."""
    return read_csv(spark, folder, schemas.PROPERTY_SALES, recursive=True, file_glob="*.csv.gz", multi_line=True)


def read_station_status_json(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Polled station feeds, one (possibly indented) JSON document per file."""
    return read_json_documents(spark, folder, schemas.STATION_STATUS, multi_line=True, recursive=True)


def read_station_information_json(spark: SparkSession, path: PathLike) -> DataFrame:
    """The station reference feed, one JSON document: one row per station."""
    feed = read_json_documents(spark, path, schemas.STATION_INFORMATION_FEED, multi_line=True)
    return feed.select(F.inline("data.stations"))


def read_drive_csv(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Every daily drive report under ``folder`` as one table."""
    return read_csv(spark, folder, schemas.DRIVE_STATS, recursive=True, file_glob="*.csv*")


def read_taxi_zones_csv(spark: SparkSession, path: PathLike) -> DataFrame:
    """The zone lookup as published; "N/A" stays text, an empty field is NULL."""
    return read_csv(spark, path, schemas.TAXI_ZONES)


def read_monthly_trips(spark: SparkSession, paths: PathLike) -> DataFrame:
    """Monthly trip files as one table, the union of their columns; a column missing from
    a file is NULL for its rows. Columns come out in the declared order and types.

    The publisher's names for the zones are mapped to ours. Only ``cbd_congestion_fee``, which
    began in 2025, may be missing from all files; any other missing column is an error."""
    merged = read_parquet(spark, paths, merge_schema=True, recursive=True)
    merged = merged.withColumnsRenamed({"PULocationID": "pu_location_id", "DOLocationID": "do_location_id"})
    present = {name.lower() for name in merged.columns}
    missing = [f.name for f in schemas.TRIPS.fields if f.name not in present and f.name != "cbd_congestion_fee"]
    if missing:
        raise ValueError(f"trip files lack the columns {', '.join(missing)}")
    return merged.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.TRIPS.fields
        ]
    )


def run_movies_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the movies table as one headed CSV file and read it back under the schema."""
    path = run_folder(spark, "movies_csv")
    write_csv(read_table(spark, tables_dir, "movies").select("movie_id", "title", "genres"), path, single_file=True)
    return read_movies_csv(spark, path)


MOVIES_CSV_ROUNDTRIP_SQL = "SELECT movie_id, title, genres FROM movies"
