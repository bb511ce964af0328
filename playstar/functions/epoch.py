"""Derive UTC calendar fields from epoch milliseconds.

These functions use integer arithmetic, so they are independent of the session time zone and compute the hour,
weekday, day and week for any bigint, even a timestamp mistakenly logged in microseconds. Group by the integer
values and convert to dates last, because dates outside the years 1 to 9999 become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# 0001-01-01 and 9999-12-31, in days since 1970-01-01.
FIRST_DAY = -719_162
LAST_DAY = 2_932_896

# The Gregorian calendar repeats, weekdays included, after this many years and days.
_CYCLE_YEARS = 400
_CYCLE_DAYS = 146_097
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def period_number(epoch_ms: Column | str, period_ms: int) -> Column:
    """Return the number of ``period_ms`` periods since the epoch, rounded down."""
    epoch_ms = _to_column(epoch_ms)
    return call_function("div", epoch_ms, lit(period_ms)) - (
        epoch_ms % period_ms < 0
    ).cast("int")


def periods_since(epoch_ms: Column | str, origin_ms: int, period_ms: int) -> Column:
    """Return the :func:`period_number` relative to ``origin_ms``, without overflowing for any timestamp."""
    origin_period, remainder_ms = divmod(origin_ms, period_ms)
    return (
        period_number(epoch_ms, period_ms)
        - origin_period
        - (pmod(epoch_ms, lit(period_ms)) < remainder_ms).cast("int")
    )


def day_number(epoch_ms: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return period_number(epoch_ms, DAY_MS)


def week_number(epoch_ms: Column | str) -> Column:
    """Return the UTC week index (Monday to Sunday), where week 0 contains 1970-01-01."""
    return periods_since(epoch_ms, -_DAYS_FROM_MONDAY_TO_EPOCH * DAY_MS, WEEK_MS)


def day_to_date(epoch_day: Column | str) -> Column:
    """Convert a :func:`day_number` to a date."""
    epoch_day = _to_column(epoch_day)
    return date_from_unix_date(
        when(epoch_day.between(FIRST_DAY, LAST_DAY), epoch_day).cast("int")
    )


def week_start_date(epoch_week: Column | str) -> Column:
    """Convert a :func:`week_number` to the date of its Monday."""
    return day_to_date(_to_column(epoch_week) * 7 - _DAYS_FROM_MONDAY_TO_EPOCH)


def utc_date(epoch_ms: Column | str) -> Column:
    """Return the UTC date."""
    return day_to_date(day_number(epoch_ms))


def utc_hour(epoch_ms: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return call_function("div", pmod(epoch_ms, lit(DAY_MS)), lit(HOUR_MS))


def utc_week_day(epoch_ms: Column | str) -> Column:
    """Return the UTC day of the week, where Sunday is 0."""
    return pmod(day_number(epoch_ms) + _DAYS_FROM_MONDAY_TO_EPOCH + 1, lit(7))


def week_start(epoch_ms: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return week_start_date(week_number(epoch_ms))


def calendar_parts(
    epoch_ms: Column | str, data_type: str = "smallint"
) -> dict[str, Column]:
    """Return the time dimension columns for a timestamp, truncated toward zero to whole seconds.

    ``week`` is the ISO week while ``year`` is the calendar year, and ``week_day`` starts at 0 on Sunday.
    A year that overflows the integer type ``data_type`` becomes null.
    """
    truncated_ms = (
        call_function("div", _to_column(epoch_ms), lit(SECOND_MS)) * SECOND_MS
    )
    cycle_date = date_from_unix_date(
        pmod(day_number(truncated_ms), lit(_CYCLE_DAYS)).cast("int")
    )
    parts = {
        "hour": utc_hour(truncated_ms),
        "day": dayofmonth(cycle_date),
        "week": weekofyear(cycle_date),
        "month": month(cycle_date),
        "year": year(cycle_date)
        + period_number(truncated_ms, _CYCLE_DAYS * DAY_MS) * _CYCLE_YEARS,
        "week_day": utc_week_day(truncated_ms),
    }
    return {name: part.try_cast(data_type) for name, part in parts.items()}
