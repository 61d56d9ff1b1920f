"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_to_micros(seconds: Column) -> Column:
    """Epoch seconds (double) to epoch microseconds, rounding halves to even.

    The whole seconds and the fraction are handled apart, in the same way as
    Python's ``datetime.fromtimestamp``, so that the long value is exact and
    agrees with the collector for every input.
    """
    whole = F.floor(seconds)
    frac_us = F.bround((seconds - whole) * F.lit(1e6), 0).cast("long")
    return whole.cast("long") * F.lit(MICROS_PER_SECOND) + frac_us


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a microsecond TIMESTAMP."""
    return F.timestamp_micros(epoch_to_micros(seconds))


def ts_seconds(ts: Column) -> Column:
    """TIMESTAMP to epoch seconds as a double, keeping microseconds."""
    return F.unix_micros(ts) / F.lit(1e6)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (double)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400.0)).cast("int"))


def day_start_micros(day: Column) -> Column:
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
