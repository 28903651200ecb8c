"""Reusable relational operators."""

from strata.operators.dedup import latest_per_key, smallest_per_key
from strata.operators.joins import hot_keys, lookup, salted_left_join
from strata.operators.layout import materialized, repartition_by
from strata.operators.quality import (
    cleaning_audit,
    fill_defaults,
    flag_failures,
    passes,
    profile_numeric,
    rule_failure_counts,
)
from strata.operators.quantiles import exact_percentiles, null_safe_join
from strata.operators.ranking import rank_rows, top_k_per_group, top_n
from strata.operators.stats import group_stats, key_skew_profile

__all__ = [
    "cleaning_audit",
    "exact_percentiles",
    "fill_defaults",
    "flag_failures",
    "group_stats",
    "hot_keys",
    "key_skew_profile",
    "latest_per_key",
    "lookup",
    "materialized",
    "null_safe_join",
    "passes",
    "profile_numeric",
    "rank_rows",
    "repartition_by",
    "rule_failure_counts",
    "salted_left_join",
    "smallest_per_key",
    "top_k_per_group",
    "top_n",
]
