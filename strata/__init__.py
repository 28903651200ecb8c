"""strata: bronze -> silver -> gold analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``strata.sources``   typed readers and writers (CSV dialects, gzip, nested JSON,
                       partitioned Parquet, format conversion, incremental upserts).
* ``strata.operators`` reusable relational building blocks (validation, keyed
                       deduplication, size-checked lookups, salted joins, distributed
                       ranking, profiles).
* ``strata.functions`` column expressions and the rating-band user functions.
* ``strata.plans``     the domain jobs: film ratings, taxi trips, property sales,
                       road accidents, bike stations, drive reliability, ALS.
* ``strata.streaming`` Structured Streaming jobs over arriving files.

The caller owns the ``SparkSession``. Nothing here collects a table to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
