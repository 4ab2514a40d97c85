"""Closed-form business-day arithmetic.

Weekdays (Monday to Friday) are indexed consecutively from a reference Monday. Counting weekdays reduces to
subtraction and offsetting a date to addition, so both take constant time regardless of the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.columns import ColumnLike, as_column

_FIRST_MONDAY = date(1970, 1, 5)


def _count_weekdays_in_first_n_days(n_days: Column) -> Column:
    return (F.floor(n_days / 7) * 5 + F.least(F.pmod(n_days, 7), F.lit(5))).cast("int")


def _count_weekdays_before(day: ColumnLike) -> Column:
    return _count_weekdays_in_first_n_days(
        F.datediff(as_column(day), F.lit(_FIRST_MONDAY))
    )


def _count_weekdays_through(day: ColumnLike) -> Column:
    return _count_weekdays_in_first_n_days(
        F.datediff(as_column(day), F.lit(_FIRST_MONDAY)) + 1
    )


def _weekday_index_to_date(weekday_index: Column) -> Column:
    """Convert a zero-based weekday index, counted from `_FIRST_MONDAY`, to a date."""
    return F.date_add(
        F.lit(_FIRST_MONDAY),
        (weekday_index + F.floor(weekday_index / 5) * 2).cast("int"),
    )


def is_business_day(day: ColumnLike, holidays: Sequence[date] = ()) -> Column:
    """Check whether `day` is a weekday and not a holiday."""
    is_weekday = F.weekday(as_column(day)) < 5
    return is_weekday & ~as_column(day).isin(*holidays) if holidays else is_weekday


def add_weekdays(day: ColumnLike, count: Column | int) -> Column:
    """Return the `count`-th weekday strictly after `day`. `count` must be at least 1."""
    return _weekday_index_to_date(_count_weekdays_through(day) + (count - 1))


def subtract_weekdays(day: ColumnLike, count: Column | int) -> Column:
    """Return the `count`-th weekday strictly before `day`.

    A count of 0 returns `day` itself, or the following Monday if it falls on a weekend.
    """
    return _weekday_index_to_date(_count_weekdays_before(day) - count)


def count_weekdays_after(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Count weekdays from `start_date` (exclusive) to `end_date` (inclusive)."""
    return _count_weekdays_through(end_date) - _count_weekdays_through(start_date)


def count_weekdays_between(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Count weekdays between two distinct dates, excluding both endpoints."""
    return _count_weekdays_before(end_date) - _count_weekdays_through(start_date)


def count_business_days(
    start_date: ColumnLike, end_date: ColumnLike, holidays: Sequence[date] = ()
) -> Column:
    """Count non-holiday weekdays in the inclusive date range, or return 0 if `end_date` is before `start_date`."""
    start_date, end_date = as_column(start_date), as_column(end_date)
    n_days = _count_weekdays_through(end_date) - _count_weekdays_before(start_date)
    weekday_holidays = sorted(
        {holiday for holiday in holidays if holiday.weekday() < 5}
    )
    if weekday_holidays:
        n_days -= F.size(
            F.filter(
                F.lit(weekday_holidays),
                lambda holiday: holiday.between(start_date, end_date),
            )
        )
    return F.when(start_date > end_date, 0).otherwise(n_days)


def days_late(
    last_file_date: ColumnLike, run_date: ColumnLike, holidays: Sequence[date] = ()
) -> Column:
    """Count business days from `last_file_date` through `run_date`, minus 1. Null if `last_file_date` is null."""
    return count_business_days(last_file_date, run_date, holidays) - 1
