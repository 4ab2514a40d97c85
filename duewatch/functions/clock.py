"""Formatting and arithmetic for dates and wall-clock timestamps.

Timestamps are timezone-naive and are never converted through the session time zone, so daylight saving
time transitions do not affect results.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.columns import ColumnLike, as_column

_MINUTES_PER_DAY = 24 * 60
_ISO_WIDTH_WITH_FRACTION = len("2000-01-01T00:00:00.000000")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` alone would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_date(timestamp: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnLike) -> Column:
    """Convert a date to a timestamp at 00:00:00."""
    return as_column(day).cast("timestamp_ntz")


def start_of_month(day: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_date(day), "month")


def to_epoch_minutes(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    timestamp_ntz = as_column(timestamp).cast("timestamp_ntz")
    epoch_days = F.unix_date(to_date(timestamp_ntz)).cast("long")
    return (
        epoch_days * _MINUTES_PER_DAY
        + F.hour(timestamp_ntz) * 60
        + F.minute(timestamp_ntz)
    )


def from_epoch_minutes(epoch_minutes: Column) -> Column:
    """Convert a `to_epoch_minutes` value back to the timestamp at the start of that minute."""
    day = F.date_from_unix_date(F.floor(epoch_minutes / _MINUTES_PER_DAY).cast("int"))
    return start_of_day(day) + F.make_dt_interval(
        mins=F.pmod(epoch_minutes, _MINUTES_PER_DAY).cast("int")
    )


def whole_seconds_since(day: ColumnLike, timestamp: ColumnLike) -> Column:
    """Return the seconds elapsed from the start of `day` to `timestamp`, discarding fractional seconds."""
    minutes = (
        to_epoch_minutes(timestamp)
        - F.unix_date(as_column(day)).cast("long") * _MINUTES_PER_DAY
    )
    return minutes * 60 + F.second(as_column(timestamp))


def hours_between(start_time: ColumnLike, end_time: ColumnLike) -> Column:
    """Return the time between two timestamps in fractional hours."""
    return (as_column(end_time) - as_column(start_time)).cast("decimal(20,6)").cast(
        "double"
    ) / 3600


def format_date(day: ColumnLike) -> Column:
    """Format a date as dd/MM/yyyy."""
    return F.date_format(as_column(day), "dd/MM/yyyy")


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as dd/MM/yyyy HH:mm:ss."""
    time_of_day = F.substring_index(as_column(timestamp).cast("string"), " ", -1)
    return F.concat(
        format_date(to_date(timestamp)),
        F.lit(" "),
        F.substring_index(time_of_day, ".", 1),
    )


def format_iso_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss, appending six-digit microseconds if they are nonzero."""
    iso_string = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.when(
        iso_string.contains("."), F.rpad(iso_string, _ISO_WIDTH_WITH_FRACTION, "0")
    ).otherwise(iso_string)
