"""The rating-to-band transform in three forms: native expression, Python UDF, pandas UDF.

All three give the same band for the same rating. The native form stays in the JVM and
is the one to use; the two Python forms exist to compare the cost of leaving it. Their
bodies are built inside factory functions so that they are shipped to Python workers by
value and need nothing from this package on the workers' path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_BELOW = 2.5
HIGH_FROM = 4.0


def band_native(rating: str | Column) -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r < LOW_BELOW, "low").when(r < HIGH_FROM, "medium").when(r >= HIGH_FROM, "high")


def band_udf():
    """Row-at-a-time Python UDF (the slow path)."""
    low_below, high_from = LOW_BELOW, HIGH_FROM

    def band(rating):
        if rating is None or rating != rating:
            return None
        if rating < low_below:
            return "low"
        if rating < high_from:
            return "medium"
        return "high"

    return F.udf(band, "string")


def band_pandas_udf():
    """Vectorised pandas UDF: one Arrow batch per call."""
    import numpy as np
    import pandas as pd

    low_below, high_from = LOW_BELOW, HIGH_FROM

    def band(ratings: pd.Series) -> pd.Series:
        values = ratings.to_numpy(dtype="float64", na_value=np.nan)
        out = np.select(
            [values < low_below, values < high_from, values >= high_from], ["low", "medium", "high"], default=None
        )
        return pd.Series(out, dtype="object")

    band.__annotations__ = {"ratings": pd.Series, "return": pd.Series}
    return F.pandas_udf(band, "string")


def rating_band_variants(ratings: DataFrame) -> DataFrame:
    """Each rating banded three ways, tagged by ``variant`` (native, udf, vectorized)."""
    base = ratings.select("user_id", "movie_id", "rating")
    variants = {
        "native": band_native("rating"),
        "udf": band_udf()(F.col("rating")),
        "vectorized": band_pandas_udf()(F.col("rating")),
    }
    frames = [base.select(F.lit(v).alias("variant"), "*", expr.alias("band")) for v, expr in variants.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
