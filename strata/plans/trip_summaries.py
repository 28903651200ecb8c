"""Trip figures of days, months and years from one small stored summary per day.

A summary holds sums and two sketches, one of the routes driven and one of the fares. Sketches
can be merged, so any period is reported from its days' summaries, and the trips themselves are
read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import read_parquet

#: Size of the route sketch (2**14 registers, about 0.8 % standard error) and of the fare sketch
#: (ranks within about 0.5 %).
ROUTE_SKETCH, FARE_SKETCH = 14, 800


def summarise_days(trips: DataFrame) -> DataFrame:
    """One row per pickup day: ``trips``, ``revenue`` and the sketches ``routes`` and ``fares``."""
    return trips.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.hll_sketch_agg(F.concat_ws(">", "pu_location_id", "do_location_id"), ROUTE_SKETCH).alias("routes"),
        F.kll_sketch_agg_double("fare_amount", FARE_SKETCH).alias("fares"),
    )


def store_days(trips: DataFrame, summaries: str) -> None:
    """Add the days of ``trips`` to the table at ``summaries``.

    Days that it holds already are replaced, so ``trips`` must have all trips of its days, and
    storing them again changes nothing. Other days are neither read nor written.
    """
    days = summarise_days(trips).repartition("day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries)


def report_periods(summaries: DataFrame) -> DataFrame:
    """Trips, revenue, number of different routes and median fare per day, month and calendar year.

    Trips and revenue are exact, the other two estimates; the median is a fare that was paid.
    """
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")),
        *[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year")],
    )
    return summaries.select("*", F.inline(periods)).groupBy("period", "period_start").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("fares", FARE_SKETCH), F.lit(0.5)).alias("median_fare"),
    )


def read_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    return read_parquet(spark, summaries).withColumn("day", F.col("day").cast("date"))
