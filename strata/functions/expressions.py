"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = str | Column


def col_of(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def round_half_up(c: ColumnLike, scale: int) -> Column:
    """Round half away from zero on the decimal text of a double (4.475 -> 4.48).

    Spark's ``round`` applies HALF_UP to the shortest decimal form of the value; the
    input is widened to double first so float inputs give clean double outputs.
    """
    return F.round(col_of(c).cast("double"), scale)


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as double when the denominator is positive, else NULL (never raises)."""
    den_c = col_of(den)
    return F.when(den_c > 0, col_of(num).cast("double") / den_c.cast("double"))


def non_nan(c: ColumnLike) -> Column:
    """The value, or NULL when it is NaN; keeps NaN out of statistics."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def iso_weekday(c: ColumnLike) -> Column:
    """ISO day of week, 1 = Monday ... 7 = Sunday, for a date or timestamp."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Microseconds from one zone-less timestamp to another.

    Taken from the fields of their difference, which no session time zone affects: the hour
    that summer time skips is an hour like any other.
    """
    span = col_of(end) - col_of(start)
    days, hours, minutes = (F.extract(F.lit(part), span).cast("bigint") for part in ("DAY", "HOUR", "MINUTE"))
    whole = (days * 24 + hours) * 3_600 + minutes * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("bigint")


def ntz_micros(c: ColumnLike) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(_epoch_ntz(), c)


def ntz_to_instant(c: ColumnLike) -> Column:
    """Read a zone-less timestamp as a UTC instant (``timestamp``), whatever the session zone.

    Watermarks and event-time windows need an instant; windows computed on the result
    fall on UTC hour boundaries.
    """
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: ColumnLike) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), _epoch_ntz())


def epoch_seconds_to_ntz(c: ColumnLike) -> Column:
    """Epoch seconds as a zone-less UTC timestamp."""
    return F.timestamp_add("SECOND", col_of(c), _epoch_ntz())


def epoch_seconds_to_instant(c: ColumnLike) -> Column:
    return F.timestamp_seconds(col_of(c))


def utc_year_of_epoch(c: ColumnLike) -> Column:
    """Calendar year, in UTC, of an epoch-seconds value."""
    return F.year(epoch_seconds_to_ntz(c)).cast("int")


def decimal_comma_to_double(c: ColumnLike) -> Column:
    """Parse text such as ``48,8566`` as 48.8566; empty, NULL or junk gives NULL."""
    return F.regexp_replace(F.trim(col_of(c)), ",", ".").try_cast("double")


def hour_from_hhmm(c: ColumnLike) -> Column:
    """Hour of a ``HH:MM`` (or compact ``HMM``/``HHMM``) time of day.

    With a colon the hour is the number before it; without one it is the number formed by
    all but the last two digits, and 0 when nothing remains.
    """
    s = col_of(c)
    head = F.substring(s, F.lit(1), F.greatest(F.length(s) - 2, F.lit(0)))
    return (
        F.when(s.contains(":"), F.substring_index(s, ":", 1).try_cast("int"))
        .when(F.length(head) == 0, F.lit(0))
        .otherwise(head.try_cast("int"))
        .cast("int")
    )


def split_tokens(c: ColumnLike, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty and repeated tokens."""
    return F.split(col_of(c), "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, -1)
