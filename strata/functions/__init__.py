"""Column expressions and user functions."""

from strata.functions.expressions import (
    decimal_comma_to_double,
    epoch_seconds_to_instant,
    epoch_seconds_to_ntz,
    hour_from_hhmm,
    instant_to_ntz,
    iso_weekday,
    non_nan,
    ntz_micros,
    ntz_to_instant,
    round_half_up,
    safe_ratio,
    split_tokens,
    utc_year_of_epoch,
)

__all__ = [
    "decimal_comma_to_double",
    "epoch_seconds_to_instant",
    "epoch_seconds_to_ntz",
    "hour_from_hhmm",
    "instant_to_ntz",
    "iso_weekday",
    "non_nan",
    "ntz_micros",
    "ntz_to_instant",
    "round_half_up",
    "safe_ratio",
    "split_tokens",
    "utc_year_of_epoch",
]
