"""A home price index from successive sales of alike homes."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.sales import cast_property_sales, dwelling_sales, sales_per_mutation
from strata.sources.files import read_table

ALIKE = ["code_commune", "type_local", "rooms", "built_area"]


def sale_pairs(sales: DataFrame) -> DataFrame:
    """Successive sales of alike homes that fall in different quarters, summed per pair of quarters.

    ``sales`` has the columns of ``ALIKE``, ``sale_date``, ``id_mutation`` and ``valeur_fonciere``. Only the
    first and the last sale of a quarter can belong to such a pair, so each quarter of a kind of
    home shrinks to one row before its quarters are put in order.
    """
    sale = F.struct("sale_date", "id_mutation", F.ln("valeur_fonciere").alias("price"))
    quarters = sales.groupBy(*ALIKE, F.trunc("sale_date", "quarter").alias("later")).agg(F.min(sale).alias("first"), F.max(sale).alias("last"))
    order = Window.partitionBy(*ALIKE).orderBy("later")
    pairs = quarters.select("later", F.lag("later").over(order).alias("earlier"), (F.col("first.price") - F.lag("last.price").over(order)).alias("rise"))
    return pairs.where("earlier is not null").groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("rise").alias("rise"))


def fit_levels(pairs: list[tuple[date, date, int, float]]) -> dict[date, float | None]:
    """Log price level of each quarter that best explains the rises, by least squares.

    ``pairs`` has earlier quarter, later quarter, number of pairs and sum of their log rises. The
    earliest quarter has level 0; quarters that no chain of pairs links to it have none.
    """
    quarters = sorted({q for pair in pairs for q in pair[:2]})
    at = {q: i for i, q in enumerate(quarters)}
    weights, rises = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for earlier, later, n, rise in pairs:
        a, b = at[earlier], at[later]
        weights[[a, b], [a, b]] += n
        weights[[a, b], [b, a]] -= n
        rises[b] += rise
        rises[a] -= rise
    linked, todo = set(), [0] if quarters else []
    while todo:
        a = todo.pop()
        if a not in linked:
            linked.add(a)
            todo += np.flatnonzero(weights[a]).tolist()
    free = sorted(linked - {0})
    levels = np.linalg.solve(weights[np.ix_(free, free)], rises[free])
    return dict.fromkeys(quarters) | {quarters[i]: float(v) for i, v in zip([0, *free], [0.0, *levels], strict=True) if quarters}


def matched_homes_price_index(sales: DataFrame) -> DataFrame:
    """Price index per quarter, 100 in the earliest, from ``sales`` as in ``sale_pairs``.

    Only sums per pair of quarters come to the driver: their number depends on the years covered,
    not on the sales. ``price_index`` is NULL for quarters that no chain of pairs links to the first.
    """
    pairs = [tuple(row) for row in sale_pairs(sales).collect()]
    levels = fit_levels(pairs) if pairs else {}
    rows = [
        (quarter, sum(n for earlier, later, n, _ in pairs if quarter in (earlier, later)), None if level is None else 100 * math.exp(level))
        for quarter, level in levels.items()
    ]
    return sales.sparkSession.createDataFrame(rows, "quarter date, pairs bigint, price_index double")


def run_matched_homes_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cast_property_sales(read_table(spark, tables_dir, "property_sales"))
    mutations = sales_per_mutation(lines)
    sales = dwelling_sales(lines, mutations).where("rooms is not null")
    return matched_homes_price_index(sales.join(mutations.select("id_mutation", "sale_date"), "id_mutation"))
