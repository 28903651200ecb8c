"""Data-quality operators: validation rules, defaults, cleaning audits and column profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.expressions import non_nan


def passes(rule: Column) -> Column:
    """A rule passes only when it is TRUE; FALSE and NULL both fail."""
    return F.coalesce(rule, F.lit(False))


def flag_failures(df: DataFrame, rules: Mapping[str, Column], out: str = "failed_rules") -> DataFrame:
    """Add ``out``: the sorted names of the rules a row fails (empty when it passes all)."""
    names = sorted(rules)
    failed = F.array_compact(F.array(*[F.when(~passes(rules[n]), F.lit(n)) for n in names]))
    return df.withColumn(out, failed)


def rule_failure_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Failures per rule in one pass, plus ``any`` (fails at least one) and ``none`` (passes all).

    One global aggregate with partial aggregation: each task sends a single row.
    """
    names = sorted(rules)
    ok = {n: passes(rules[n]) for n in names}
    all_ok = F.lit(True)
    for n in names:
        all_ok = all_ok & ok[n]
    counts = df.agg(
        *[F.count_if(~ok[n]).alias(n) for n in names],
        F.count_if(~all_ok).alias("any"),
        F.count_if(all_ok).alias("none"),
    )
    labels = names + ["any", "none"]
    return counts.unpivot([], labels, "rule", "failed_rows").select(
        "rule", F.col("failed_rows").cast("bigint").alias("failed_rows")
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column; NaN and every non-NULL value are left alone.

    (``DataFrame.na.fill`` would also overwrite NaN in floating columns.)
    """
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: rows before and after cleaning, rows removed and percent removed (0 for no input)."""
    after = clean.select(F.count(F.lit(1))).scalar()
    return (
        raw.agg(F.count(F.lit(1)).alias("rows_before"))
        .withColumn("rows_after", after)
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
        .withColumn(
            "pct_removed",
            F.coalesce(
                F.when(F.col("rows_before") > 0, 100.0 * F.col("rows_removed") / F.col("rows_before")),
                F.lit(0.0),
            ),
        )
        .select(
            F.col("rows_before").cast("bigint"),
            F.col("rows_after").cast("bigint"),
            F.col("rows_removed").cast("bigint"),
            F.col("pct_removed").cast("double"),
        )
    )


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A typed ``describe``: per numeric column its type, non-NULL and NULL counts, mean,
    sample deviation, min and max as double. NaN counts as a value but is left out of
    the statistics. One aggregate pass over the table, then one row per column.
    """
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in numeric]
    if columns is not None:
        cols = [c for c in columns if c in cols]
    aggs = []
    for c in cols:
        t = df.schema[c].dataType.simpleString()
        v = non_nan(c).cast("double") if t in ("float", "double") else F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__non_null"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("column_type"),
                F.col(f"{c}__non_null").cast("bigint").alias("non_null"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(per_column))
