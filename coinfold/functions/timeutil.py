"""Zone-free time helpers.

Ledger times carry no zone, so cutoffs are ``TIMESTAMP_NTZ`` literals built
from text, never from Python datetimes (which Spark would shift by a zone).
Calendar days of epoch milliseconds are computed arithmetically, so they are
UTC days whatever the session zone is; another zone can be asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def utc_day_of_epoch_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value (floor, so negatives work)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def day_of_epoch_ms(ms: Column, tz: str = "UTC") -> Column:
    """Calendar day of an epoch-millisecond value in zone ``tz`` (UTC by default)."""
    if tz.upper() == "UTC":
        return utc_day_of_epoch_ms(ms)
    utc_wall = F.timestamp_millis(ms.cast("bigint")).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def ntz_epoch_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``TIMESTAMP_NTZ`` value, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def time_of_day(value: dt.datetime) -> Column:
    """A day-time interval equal to the time of day of ``value``."""
    return F.make_dt_interval(
        F.lit(0),
        F.lit(value.hour),
        F.lit(value.minute),
        F.lit(value.second + value.microsecond / 1_000_000).cast("decimal(18,6)"),
    )


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
