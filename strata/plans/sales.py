"""Property sales: typed sale lines, one row per sale, and price-per-m² analyses.

A sale (``id_mutation``) is spread over several lines, one per sold lot, each repeating
the sale's price. Lines are typed first (text dates to dates, unparseable values to
NULL, no line lost), collapsed to one row per sale, and only then turned into prices
per square metre of dwelling, so the price is never counted once per lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quantiles import exact_percentiles, null_safe_join
from strata.sources.files import read_table, write_parquet
from strata.workspace import ensure_checkpoint_dir, run_folder

DWELLING_TYPES = ("Maison", "Appartement")
SALE_NATURE = "Vente"
MIN_PRICE_M2, MAX_PRICE_M2 = 100.0, 50_000.0

CAST_COLUMNS = [
    "id_mutation", "sale_date", "year", "nature_mutation", "valeur_fonciere", "code_postal",
    "code_commune", "code_departement", "type_local", "surface_reelle_bati",
]


def cast_property_sales(raw: DataFrame) -> DataFrame:
    """All raw columns plus ``sale_date`` (strict ``yyyy-MM-dd``, else NULL) and ``year``;
    a 4-digit postal code gets back its leading zero. One row per input line."""
    return raw.withColumns(
        {
            "sale_date": F.try_to_date("date_mutation", "yyyy-MM-dd"),
            "code_postal": F.when(
                F.col("code_postal").rlike("^[0-9]{4}$"), F.lpad("code_postal", 5, "0")
            ).otherwise(F.col("code_postal")),
        }
    ).withColumn("year", F.year("sale_date").cast("int"))


def sales_per_mutation(lines: DataFrame) -> DataFrame:
    """One row per sale from its distinct lines: the sale's own fields (smallest non-NULL if
    they ever differ), the number of lines and dwellings, and the dwellings' built area."""
    dwelling = F.col("type_local").isin(*DWELLING_TYPES)
    return lines.distinct().groupBy("id_mutation").agg(
        F.min("sale_date").alias("sale_date"),
        F.min("nature_mutation").alias("nature_mutation"),
        F.min("valeur_fonciere").alias("valeur_fonciere"),
        F.min("code_departement").alias("code_departement"),
        F.min("code_commune").alias("code_commune"),
        F.min("nom_commune").alias("nom_commune"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(dwelling).cast("bigint").alias("dwellings"),
        F.sum(F.when(dwelling, F.col("surface_reelle_bati"))).alias("built_area"),
    )


def price_per_area(mutations: DataFrame, lo: float = MIN_PRICE_M2, hi: float = MAX_PRICE_M2) -> DataFrame:
    """Price per m² of dwelling sales with a built area, within [lo, hi]."""
    qualifies = (
        (F.col("nature_mutation") == SALE_NATURE)
        & F.col("sale_date").isNotNull()
        & F.col("valeur_fonciere").isNotNull()
        & (F.col("dwellings") >= 1)
        & (F.col("built_area") > 0)
    )
    priced = mutations.where(qualifies).withColumn(
        "price_per_m2", F.col("valeur_fonciere") / F.col("built_area")
    )
    return priced.where(F.col("price_per_m2").between(lo, hi)).select(
        "id_mutation",
        F.year("sale_date").cast("int").alias("year"),
        "code_departement", "code_commune", "nom_commune", "valeur_fonciere", "built_area", "price_per_m2",
    )


def price_by_locality(prices: DataFrame) -> DataFrame:
    """Sales, mean and exact median price per m² by commune, by department and overall.

    Each priced sale is counted once per level (commune, department, all), like a
    rollup; the expanded rows are checkpointed once and feed both the counts and the
    medians, which come from :func:`exact_percentiles`, so the 'all' level and a
    dominant department are never gathered in one task.
    """
    price = F.col("price_per_m2")
    levels = prices.select(
        F.inline(
            F.array(
                F.struct(F.lit("commune").alias("level"), F.col("code_departement"), F.col("code_commune"),
                         F.col("nom_commune"), price),
                F.struct(F.lit("department").alias("level"), F.col("code_departement"),
                         F.lit(None).cast("string").alias("code_commune"), F.lit(None).cast("string").alias("nom_commune"), price),
                F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("code_departement"),
                         F.lit(None).cast("string").alias("code_commune"), F.lit(None).cast("string").alias("nom_commune"), price),
            )
        )
    )
    ensure_checkpoint_dir(prices.sparkSession)
    levels = levels.checkpoint(eager=True)
    keys = ["level", "code_departement", "code_commune"]
    stats = levels.groupBy(*keys).agg(
        F.min("nom_commune").alias("nom_commune"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.avg("price_per_m2").alias("mean_price_m2"),
    )
    medians = exact_percentiles(levels, keys, "price_per_m2", {"median_price_m2": 0.5}, materialize=False).drop("n")
    return null_safe_join(stats, medians, keys).select(
        "level", "code_departement", "code_commune", "nom_commune", "sales", "mean_price_m2", "median_price_m2"
    )


def dwelling_sales(lines: DataFrame, mutations: DataFrame) -> DataFrame:
    """Priced sales of exactly one dwelling, with its ``type_local`` and ``rooms``."""
    dwellings = lines.distinct().where(F.col("type_local").isin(*DWELLING_TYPES)).select(
        "id_mutation", "type_local", F.col("nombre_pieces_principales").alias("rooms")
    )
    return price_per_area(mutations.where("dwellings = 1")).join(dwellings, "id_mutation")


def price_by_dwelling_size(lines: DataFrame, mutations: DataFrame) -> DataFrame:
    """Sales and exact median price, area and price per m² by dwelling type and rooms, for
    priced sales of exactly one dwelling."""
    ensure_checkpoint_dir(lines.sparkSession)
    sales = dwelling_sales(lines, mutations).checkpoint(eager=True)
    keys = ["type_local", "rooms"]
    out = sales.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("sales"))
    for name, value in (("median_price", "valeur_fonciere"), ("median_area", "built_area"), ("median_price_m2", "price_per_m2")):
        medians = exact_percentiles(sales, keys, value, {name: 0.5}, materialize=False).drop("n")
        out = null_safe_join(out, medians, keys)
    return out


def price_trend(prices: DataFrame) -> DataFrame:
    """Median price per m² per department and year, with the change from the same
    department's previous calendar year (NULL when that year has no sales)."""
    yearly = exact_percentiles(
        prices, ["code_departement", "year"], "price_per_m2", {"median_price_m2": 0.5}
    ).withColumnRenamed("n", "sales")
    previous = yearly.select(
        "code_departement", (F.col("year") + 1).alias("year"), F.col("median_price_m2").alias("_prev")
    )
    return null_safe_join(yearly, previous, ["code_departement", "year"], how="left").select(
        "code_departement", "year", F.col("sales").cast("bigint").alias("sales"), "median_price_m2",
        F.when(F.col("_prev") != 0, 100.0 * (F.col("median_price_m2") - F.col("_prev")) / F.col("_prev")).alias("change_pct"),
    )


def approx_median_price_by_department(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per m² per department (rank error about 1/accuracy)."""
    return prices.groupBy("code_departement").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.percentile_approx("price_per_m2", 0.5, accuracy).alias("median_estimate"),
    )


# --------------------------------------------------------------------------- runners


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_per_area(sales_per_mutation(cast_property_sales(read_table(spark, tables_dir, "property_sales"))))


def run_cast_property_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_property_sales(read_table(spark, tables_dir, "property_sales")).select(*CAST_COLUMNS)


def run_sales_per_mutation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_per_mutation(cast_property_sales(read_table(spark, tables_dir, "property_sales")))


def run_price_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prices(spark, tables_dir)


def run_price_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_locality(_prices(spark, tables_dir))


def run_price_by_dwelling_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cast_property_sales(read_table(spark, tables_dir, "property_sales"))
    return price_by_dwelling_size(lines, sales_per_mutation(lines))


def run_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_trend(_prices(spark, tables_dir))


def run_approx_median_price_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_price_by_department(_prices(spark, tables_dir))


PARTITIONED_COLUMNS = [
    "id_mutation", "sale_date", "valeur_fonciere", "code_commune", "code_departement", "type_local",
    "surface_reelle_bati",
]


def write_lines_by_department(lines: DataFrame, path: str) -> None:
    """Write typed sale lines partitioned by department code."""
    write_parquet(lines, path, partition_by=["code_departement"])


def read_lines_by_department(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read partitioned sale lines with the department declared as text, so '01' stays '01'."""
    return spark.read.schema(schema).parquet(path)


def run_sales_by_department_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "sale_lines_by_department")
    lines = cast_property_sales(read_table(spark, tables_dir, "property_sales")).select(*PARTITIONED_COLUMNS)
    write_lines_by_department(lines, path)
    return read_lines_by_department(spark, path, lines.schema).select(*PARTITIONED_COLUMNS)


# --------------------------------------------------------------------------- the same results in SQL

CAST_PROPERTY_SALES_SQL = r"""
SELECT id_mutation,
       CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(date_mutation AS DATE) END AS sale_date,
       CAST(year(CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_cast(date_mutation AS DATE) END) AS INTEGER) AS year,
       nature_mutation, valeur_fonciere,
       CASE WHEN regexp_full_match(code_postal, '[0-9]{4}') THEN lpad(code_postal, 5, '0') ELSE code_postal END AS code_postal,
       code_commune, code_departement, type_local, surface_reelle_bati
FROM property_sales
"""

_CAST_ALL = CAST_PROPERTY_SALES_SQL.replace(
    "SELECT id_mutation,", "SELECT * EXCLUDE (code_postal), id_mutation AS _id,", 1
)

SALES_PER_MUTATION_SQL = rf"""
WITH l AS (SELECT DISTINCT * EXCLUDE (_id, year) FROM ({_CAST_ALL}))
SELECT id_mutation, min(sale_date) AS sale_date, min(nature_mutation) AS nature_mutation,
       min(valeur_fonciere) AS valeur_fonciere, min(code_departement) AS code_departement,
       min(code_commune) AS code_commune, min(nom_commune) AS nom_commune, count(*) AS lines,
       count(*) FILTER (WHERE type_local IN ('Maison', 'Appartement')) AS dwellings,
       sum(surface_reelle_bati) FILTER (WHERE type_local IN ('Maison', 'Appartement')) AS built_area
FROM l GROUP BY id_mutation
"""

PRICE_PER_AREA_SQL = f"""
WITH m AS ({SALES_PER_MUTATION_SQL}),
p AS (SELECT *, valeur_fonciere / built_area AS price_per_m2 FROM m
      WHERE nature_mutation = 'Vente' AND sale_date IS NOT NULL AND valeur_fonciere IS NOT NULL
        AND dwellings >= 1 AND built_area > 0)
SELECT id_mutation, CAST(year(sale_date) AS INTEGER) AS year, code_departement, code_commune, nom_commune,
       valeur_fonciere, built_area, price_per_m2
FROM p WHERE price_per_m2 BETWEEN 100 AND 50000
"""

PRICE_BY_LOCALITY_SQL = f"""
WITH p AS ({PRICE_PER_AREA_SQL})
SELECT CASE grouping(code_departement, code_commune) WHEN 0 THEN 'commune' WHEN 1 THEN 'department' ELSE 'all' END AS level,
       code_departement, code_commune,
       CASE WHEN grouping(code_departement, code_commune) = 0 THEN min(nom_commune) END AS nom_commune,
       count(*) AS sales, avg(price_per_m2) AS mean_price_m2, median(price_per_m2) AS median_price_m2
FROM p GROUP BY ROLLUP (code_departement, code_commune)
"""

PRICE_TREND_SQL = f"""
WITH p AS ({PRICE_PER_AREA_SQL}),
y AS (SELECT code_departement, year, count(*) AS sales, median(price_per_m2) AS median_price_m2
      FROM p GROUP BY code_departement, year)
SELECT y.code_departement, y.year, y.sales, y.median_price_m2,
       100.0 * (y.median_price_m2 - q.median_price_m2) / q.median_price_m2 AS change_pct
FROM y LEFT JOIN y q ON q.code_departement = y.code_departement AND q.year = y.year - 1
"""

SALES_BY_DEPARTMENT_PARTITIONED_SQL = f"""
SELECT id_mutation, sale_date, valeur_fonciere, code_commune, code_departement, type_local, surface_reelle_bati
FROM ({CAST_PROPERTY_SALES_SQL})
"""

PRICE_BY_DWELLING_SIZE_SQL = f"""
WITH p AS ({PRICE_PER_AREA_SQL}), m AS ({SALES_PER_MUTATION_SQL}),
l AS (SELECT id_mutation, type_local, nombre_pieces_principales AS rooms
      FROM (SELECT DISTINCT * FROM property_sales) WHERE type_local IN ('Maison', 'Appartement'))
SELECT l.type_local, l.rooms, count(*) AS sales, median(p.valeur_fonciere) AS median_price,
       median(p.built_area) AS median_area, median(p.price_per_m2) AS median_price_m2
FROM p JOIN m ON m.id_mutation = p.id_mutation AND m.dwellings = 1 JOIN l ON l.id_mutation = p.id_mutation
GROUP BY 1, 2
"""
