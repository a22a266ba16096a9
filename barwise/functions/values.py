"""Typing of the string leaves and keys of a quote document.

All functions return Columns built from Spark built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, digits, an optional fraction and an
# optional exponent.  Words such as NaN or Infinity, thousands separators,
# blanks and dashes are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A bar time written exactly as YYYY-MM-DD HH:MM:SS.
BAR_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INF = float("inf")


def is_bar_time(text: Column) -> Column:
    """True when the text is a bar time of the exact layout naming a real date and time."""
    return F.coalesce(text.rlike(BAR_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(),
                      F.lit(False))


def bar_time(text: Column) -> Column:
    """The text as a zoneless TIMESTAMP_NTZ, or null unless it is a valid bar time."""
    return F.when(text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def bar_time_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ written back as YYYY-MM-DD HH:MM:SS."""
    return F.date_format(ts, BAR_TIME_FORMAT)


def is_number(text: Column) -> Column:
    """True when the text is a plain finite decimal number."""
    d = text.try_cast("double")
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(_INF)), F.lit(False))


def number(text: Column) -> Column:
    """DOUBLE of a plain finite decimal, null for anything else."""
    d = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(_INF)), d)


def float32(text: Column) -> Column:
    """The 32-bit float a loader keeps: a decimal rounds to the nearest float,
    the word NaN gives NaN, anything else null."""
    return (F.when(text.rlike(NUMBER_PATTERN), text.try_cast("float"))
            .when(text == F.lit("NaN"), F.lit(float("nan")).cast("float")))


def nan_to_null(value: Column) -> Column:
    """Widen a float column to DOUBLE exactly, with NaN as null."""
    return F.when(~F.isnan(value), value.cast("double"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a zoneless time, reading the wall clock as UTC."""
    return F.unix_timestamp(ts).cast("double")


def utc_hour(instant: Column) -> Column:
    """Start of the UTC hour holding an instant, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / F.lit(3600)) * F.lit(3600))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
