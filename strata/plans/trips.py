"""Taxi trips: validation with quarantine, silver trips, and the gold analyses.

Raw trips arrive with late and out-of-period rows, negative amounts and exact repeats.
Five named rules decide validity; failing rows go to a quarantine table with the sorted
names of the rules they fail, and passing rows, with repeats removed, form silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.expressions import iso_weekday, micros_between, safe_ratio
from strata.operators.joins import hot_keys, salted_left_join
from strata.operators.quantiles import exact_percentiles
from strata.operators.quality import fill_defaults, flag_failures, rule_failure_counts
from strata.operators.ranking import top_n
from strata.sources.files import read_parquet, read_table, read_where, write_parquet
from strata.sources.formats import convert_formats
from strata.workspace import ensure_checkpoint_dir, run_folder

PERIOD_START = "2024-07-01 00:00:00"
PERIOD_END = "2025-07-01 00:00:00"
MAX_DISTANCE_MILES = 500
MAX_DURATION_MICROS = 24 * 3600 * 1_000_000
CARD = 1

# Defaults for optional trip columns that older or partial records leave NULL.
TRIP_DEFAULTS = {
    "passenger_count": 1,
    "ratecode_id": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def trip_rules() -> dict[str, Column]:
    """The validity rules; a rule fails when it is FALSE or NULL."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return {
        "pickup_in_period": (pickup >= _ts(PERIOD_START)) & (pickup < _ts(PERIOD_END)),
        "dropoff_after_pickup": dropoff > pickup,
        "duration_within_day": micros_between(pickup, dropoff) <= MAX_DURATION_MICROS,
        "distance_in_range": (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_DISTANCE_MILES),
        "amounts_non_negative": (F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0),
    }


def rule_counts(trips: DataFrame) -> DataFrame:
    """Failed rows per rule, plus ``any`` and ``none`` (rows passing every rule)."""
    return rule_failure_counts(trips, trip_rules())


def quarantine(trips: DataFrame) -> DataFrame:
    """Every failing row with the sorted list of rules it fails."""
    flagged = flag_failures(trips, trip_rules())
    return flagged.where(F.size("failed_rules") > 0)


def all_rules_pass(rules: dict[str, Column]) -> Column:
    """The conjunction of the rules, as a filter: a NULL outcome drops the row like FALSE,
    and the plain comparisons can be pushed into the Parquet scan."""
    ok = None
    for rule in rules.values():
        ok = rule if ok is None else ok & rule
    return ok


def clean_trips(trips: DataFrame) -> DataFrame:
    """Silver trips: rows passing every rule, exact repeats collapsed, columns unchanged."""
    return trips.where(all_rules_pass(trip_rules())).distinct()


def fill_trip_defaults(trips: DataFrame) -> DataFrame:
    return fill_defaults(trips, TRIP_DEFAULTS)


def revenue_by_hour(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per pickup hour (wall-clock, no zone shift)."""
    return (
        trips.groupBy(F.hour("tpep_pickup_datetime").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("mean_total", F.col("revenue") / F.col("trips"))
    )


def _zones(zones: DataFrame) -> DataFrame:
    return zones.select("location_id", "borough", "zone")


def tip_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean tip per pickup zone (all trips and card trips), with the zone's names.

    Aggregated per zone before the lookup, so the join touches one row per zone.
    """
    card = F.col("payment_type") == CARD
    per_zone = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.avg("tip_amount").alias("mean_tip"),
        F.count_if(card).cast("bigint").alias("card_trips"),
        F.avg(F.when(card, F.col("tip_amount"))).alias("mean_card_tip"),
    )
    z = _zones(zones)
    joined = per_zone.join(z, per_zone.pu_location_id == z.location_id, "left")
    return joined.select("pu_location_id", "borough", "zone", "trips", "mean_tip", "card_trips", "mean_card_tip")


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips and mean duration in minutes per ISO weekday of pickup."""
    seconds = micros_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 1e6
    return trips.groupBy(iso_weekday("tpep_pickup_datetime").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), (F.avg(seconds) / 60.0).alias("mean_minutes")
    )


def top_routes(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest (pickup, dropoff) zone pairs with both zone names."""
    pairs = trips.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    order = [F.col("trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()]
    top = top_n(pairs, order, n)
    names = zones.select("location_id", "zone")
    pu = names.withColumnsRenamed({"location_id": "pu_id", "zone": "pu_zone"})
    do = names.withColumnsRenamed({"location_id": "do_id", "zone": "do_zone"})
    named = top.join(pu, top.pu_location_id == pu.pu_id, "left").join(do, top.do_location_id == do.do_id, "left")
    return named.select("rank", "pu_location_id", "do_location_id", "pu_zone", "do_zone", "trips")


def named_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with the borough and zone of its pickup (``pu_``) and drop-off (``do_``);
    they are NULL where the zone isn't listed."""
    for end in ("pu", "do"):
        place = zones.select(
            F.col("location_id").cast("int").alias(f"{end}_location_id"),
            F.col("borough").alias(f"{end}_borough"), F.col("zone").alias(f"{end}_zone"),
        )
        trips = trips.join(place, f"{end}_location_id", "left")
    return trips


def fare_anomalies(trips: DataFrame, k: float = 1.5) -> DataFrame:
    """Trips whose fare is not positive, or whose fare per mile lies outside the pickup
    zone's interquartile fences [q1 - k*IQR, q3 + k*IQR] (exact, interpolated quartiles
    over the zone's positive fares). One row per flagged trip with its reason.

    The needed columns of the input are checkpointed once, so the quartiles and the
    flagging pass share one computation of the (deduplicated) trips."""
    ensure_checkpoint_dir(trips.sparkSession)
    with_fpm = trips.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
        "trip_distance", "fare_amount", safe_ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
    ).checkpoint(eager=True)
    quartiles = exact_percentiles(
        with_fpm.where(F.col("fare_amount") > 0), ["pu_location_id"], "fare_per_mile", {"q1": 0.25, "q3": 0.75},
        materialize=False,
    ).select("pu_location_id", "q1", "q3")
    joined = with_fpm.join(quartiles, "pu_location_id", "left")
    iqr = F.col("q3") - F.col("q1")
    reason = (
        F.when(F.col("fare_amount") <= 0, F.lit("non_positive_fare"))
        .when(F.col("fare_per_mile") < F.col("q1") - k * iqr, F.lit("low"))
        .when(F.col("fare_per_mile") > F.col("q3") + k * iqr, F.lit("high"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
        "trip_distance", "fare_amount", "fare_per_mile", "q1", "q3", "reason",
    )


def approx_fare_quantiles_by_zone(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fare per pickup zone (rank error about
    1/accuracy of the zone's trips), with the exact trip count. The sketches merge
    map-side, so a hot zone never gathers its rows in one task."""
    return trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"),
    ).select("pu_location_id", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def zone_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup zone and hour of day, with the zone's name: the
    data behind a demand heat map. Aggregated before the (broadcast) zone lookup."""
    counts = trips.groupBy("pu_location_id", F.hour("tpep_pickup_datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )
    z = _zones(zones)
    joined = counts.join(z, counts.pu_location_id == z.location_id, "left")
    return joined.select("pu_location_id", "zone", "hour", "trips", "mean_fare")


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and congestion-fee total per pickup month."""
    return trips.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
        F.sum("cbd_congestion_fee").alias("cbd_fee_total"),
    )


def salted_trips_zones_join(trips: DataFrame, zones: DataFrame, min_share: float = 0.02, buckets: int = 64) -> DataFrame:
    """Every raw trip with its pickup zone's borough and name; zones holding at least
    ``min_share`` of the trips are spread over ``buckets`` tasks. Equals a plain left join."""
    facts = trips.select("tpep_pickup_datetime", "pu_location_id", "do_location_id", "fare_amount", "total_amount")
    dim = zones.select(F.col("location_id").cast("int").alias("pu_location_id"), "borough", "zone")
    return salted_left_join(facts, dim, "pu_location_id", hot_keys(facts, "pu_location_id", min_share), buckets)


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of pickup, the silver partition columns."""
    return trips.withColumns(
        {"year": F.year("tpep_pickup_datetime"), "month": F.month("tpep_pickup_datetime")}
    )


def write_silver_trips(clean: DataFrame, path: str) -> None:
    """Write silver trips partitioned by pickup year and month."""
    write_parquet(with_pickup_month(clean), path, partition_by=["year", "month"])


def read_silver_month(spark: SparkSession, path: str, year: int, month: int,
                      predicate: Column | None = None) -> DataFrame:
    """Read one pickup month of silver trips: the partition filter prunes every other
    folder at listing time and ``predicate`` is pushed into the Parquet scan."""
    condition = (F.col("year") == year) & (F.col("month") == month)
    if predicate is not None:
        condition = condition & predicate
    return read_where(spark, path, condition)


# --------------------------------------------------------------------------- runners


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, tables_dir, "trips"))


def run_validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rows per rule; the failing rows themselves go to a quarantine table of the run."""
    raw = read_table(spark, tables_dir, "trips")
    write_parquet(quarantine(raw), run_folder(spark, "quarantine_trips"))
    return rule_counts(raw)


def run_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table and return it."""
    path = run_folder(spark, "quarantine_trips")
    write_parquet(quarantine(read_table(spark, tables_dir, "trips")), path)
    return read_parquet(spark, path).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id", "payment_type",
        "trip_distance", "fare_amount", "total_amount", "failed_rules",
    )


def trip_payment_mix(trips: DataFrame) -> DataFrame:
    """Trips and revenue share per pickup month and payment type.

    Disputed and no-charge trips often carry negative amounts, so that rule doesn't apply here;
    all others do, and exact repeats count once.
    """
    rules = {name: rule for name, rule in trip_rules().items() if name != "amounts_non_negative"}
    month = F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month")
    by_type = trips.where(all_rules_pass(rules)).distinct().groupBy(month, "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    whole = Window.partitionBy("month")
    return by_type.select(
        "month", "payment_type", "trips", (F.col("trips") / F.sum("trips").over(whole)).alias("trip_share"),
        "revenue", safe_ratio("revenue", F.sum("revenue").over(whole)).alias("revenue_share"),
    )


def run_trip_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_payment_mix(read_table(spark, tables_dir, "trips"))


def run_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver trips partitioned by pickup year and month and return them."""
    path = run_folder(spark, "silver_trips")
    write_silver_trips(_clean(spark, tables_dir), path)
    return read_parquet(spark, path).drop("year", "month")


def run_fill_trip_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_trip_defaults(read_table(spark, tables_dir, "trips")).select(
        "tpep_pickup_datetime", "pu_location_id", *TRIP_DEFAULTS, "total_amount"
    )


def run_revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_hour(_clean(spark, tables_dir))


def run_tip_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_by_zone(_clean(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def run_duration_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_weekday(_clean(spark, tables_dir))


def run_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes(_clean(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def run_fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_anomalies(_clean(spark, tables_dir))


def run_approx_fare_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fare_quantiles_by_zone(_clean(spark, tables_dir))


def run_zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_demand(_clean(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def run_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_by_month(_clean(spark, tables_dir))


def run_salted_trips_zones_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salted_trips_zones_join(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "taxi_zones"))


def run_trips_pruned_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver trips by pickup month, then read March 2025 with fares above 50."""
    path = run_folder(spark, "silver_trips")
    write_silver_trips(_clean(spark, tables_dir), path)
    march = read_silver_month(spark, path, 2025, 3, F.col("fare_amount") > 50)
    return march.select(
        "tpep_pickup_datetime", "pu_location_id", "do_location_id", "trip_distance", "fare_amount", "total_amount"
    )


def run_trips_format_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips rewritten as Parquet (snappy, zstd), ORC (zlib), JSON and CSV (gzip),
    each measured and checked against the input."""
    return convert_formats(_clean(spark, tables_dir), run_folder(spark, "trip_formats"))


# --------------------------------------------------------------------------- the same results in SQL

_RULES_SQL = {
    "pickup_in_period": "tpep_pickup_datetime >= TIMESTAMP '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP '2025-07-01'",
    "dropoff_after_pickup": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "duration_within_day": "tpep_dropoff_datetime - tpep_pickup_datetime <= INTERVAL 24 HOURS",
    "distance_in_range": "trip_distance > 0 AND trip_distance <= 500",
    "amounts_non_negative": "fare_amount >= 0 AND total_amount >= 0",
}
_ALL_PASS = " AND ".join(f"coalesce(({r}), false)" for r in _RULES_SQL.values())

VALIDATE_TRIPS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS rule, count(*) FILTER (WHERE NOT coalesce(({r}), false)) AS failed_rows FROM trips"
     for n, r in sorted(_RULES_SQL.items())]
    + [f"SELECT 'any', count(*) FILTER (WHERE NOT ({_ALL_PASS})) FROM trips",
       f"SELECT 'none', count(*) FILTER (WHERE {_ALL_PASS}) FROM trips"]
)

CLEAN_TRIPS_SQL = f"SELECT DISTINCT * FROM trips WHERE {_ALL_PASS}"
_CLEAN = f"WITH clean_trips AS ({CLEAN_TRIPS_SQL})"

FILL_TRIP_DEFAULTS_SQL = """
SELECT tpep_pickup_datetime, pu_location_id, coalesce(passenger_count, 1) AS passenger_count,
       coalesce(ratecode_id, 1) AS ratecode_id, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       coalesce(congestion_surcharge, 0.0) AS congestion_surcharge, coalesce(airport_fee, 0.0) AS airport_fee,
       coalesce(cbd_congestion_fee, 0.0) AS cbd_congestion_fee, total_amount
FROM trips
"""

REVENUE_BY_HOUR_SQL = f"""{_CLEAN}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, sum(total_amount) AS revenue,
       sum(total_amount) / count(*) AS mean_total
FROM clean_trips GROUP BY 1
"""

TIP_BY_ZONE_SQL = f"""{_CLEAN}
SELECT t.pu_location_id, z.borough, z.zone, count(*) AS trips, avg(t.tip_amount) AS mean_tip,
       count(*) FILTER (WHERE t.payment_type = 1) AS card_trips,
       avg(t.tip_amount) FILTER (WHERE t.payment_type = 1) AS mean_card_tip
FROM clean_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY t.pu_location_id, z.borough, z.zone
"""

DURATION_BY_WEEKDAY_SQL = f"""{_CLEAN}
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, count(*) AS trips,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60 AS mean_minutes
FROM clean_trips GROUP BY 1
"""

TOP_ROUTES_SQL = f"""{_CLEAN},
p AS (SELECT pu_location_id, do_location_id, count(*) AS trips FROM clean_trips GROUP BY 1, 2
      ORDER BY trips DESC, pu_location_id, do_location_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       p.pu_location_id, p.do_location_id, a.zone AS pu_zone, b.zone AS do_zone, p.trips
FROM p LEFT JOIN taxi_zones a ON a.location_id = p.pu_location_id
       LEFT JOIN taxi_zones b ON b.location_id = p.do_location_id
"""

FARE_ANOMALIES_SQL = f"""{_CLEAN},
f AS (SELECT *, CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile FROM clean_trips),
q AS (SELECT pu_location_id, quantile_cont(fare_per_mile, 0.25) AS q1, quantile_cont(fare_per_mile, 0.75) AS q3
      FROM f WHERE fare_amount > 0 GROUP BY pu_location_id),
r AS (SELECT f.*, q.q1, q.q3,
             CASE WHEN fare_amount <= 0 THEN 'non_positive_fare'
                  WHEN fare_per_mile < q1 - 1.5 * (q3 - q1) THEN 'low'
                  WHEN fare_per_mile > q3 + 1.5 * (q3 - q1) THEN 'high' END AS reason
      FROM f LEFT JOIN q USING (pu_location_id))
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       fare_amount, fare_per_mile, q1, q3, reason
FROM r WHERE reason IS NOT NULL
"""

TRIPS_BY_MONTH_SQL = f"""{_CLEAN}
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance, sum(cbd_congestion_fee) AS cbd_fee_total
FROM clean_trips GROUP BY 1
"""

SALTED_TRIPS_ZONES_JOIN_SQL = """
SELECT t.tpep_pickup_datetime, t.pu_location_id, t.do_location_id, t.fare_amount, t.total_amount, z.borough, z.zone
FROM trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
"""

TRIPS_PRUNED_READ_SQL = f"""{_CLEAN}
SELECT tpep_pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount, total_amount
FROM clean_trips
WHERE year(tpep_pickup_datetime) = 2025 AND month(tpep_pickup_datetime) = 3 AND fare_amount > 50
"""

ZONE_HOUR_DEMAND_SQL = f"""{_CLEAN}
SELECT t.pu_location_id, z.zone, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(t.fare_amount) AS mean_fare
FROM clean_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY t.pu_location_id, z.zone, hour(t.tpep_pickup_datetime)
"""

_PAYMENTS_PASS = " AND ".join(f"coalesce(({rule}), false)" for name, rule in _RULES_SQL.items() if name != "amounts_non_negative")

TRIP_PAYMENT_MIX_SQL = f"""
WITH by_type AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, payment_type,
         count(*) AS trips, sum(total_amount) AS revenue
  FROM (SELECT DISTINCT * FROM trips WHERE {_PAYMENTS_PASS}) GROUP BY ALL)
SELECT month, payment_type, trips, trips / sum(trips) OVER m AS trip_share, revenue,
       CASE WHEN sum(revenue) OVER m > 0 THEN revenue / sum(revenue) OVER m END AS revenue_share
FROM by_type WINDOW m AS (PARTITION BY month)
"""
