"""UTC date and time expressions that are independent of the session time zone.

The log's ``ts`` is in epoch milliseconds and is truncated toward zero to whole seconds before
date parts are derived. All timestamps are ``timestamp_ntz`` (no time zone).
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full 64-bit integer range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return _epoch() + F.expr("INTERVAL '1' SECOND") * seconds


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor((timestamp - _epoch()).cast("decimal(18, 6)") * SECOND_MS).cast(
        "bigint"
    )


def event_second(ts_column: str = "ts") -> Column:
    """Return the event time in whole epoch seconds."""
    return F.call_function("div", F.col(ts_column), F.lit(SECOND_MS))


def event_hour_start() -> Column:
    """Return the event time truncated to the hour."""
    return from_epoch_seconds(floor_div(event_second(), HOUR_SECONDS) * HOUR_SECONDS)


def event_date() -> Column:
    """Return the UTC date of the event."""
    return F.date_from_unix_date(floor_div(event_second(), DAY_SECONDS).cast("int"))


def partition_date(ts_column: str = "ts") -> Column:
    """Return the partition date: the event date clamped to the years 1 to 9999."""
    min_day, max_day = (
        F.lit((bound - date(1970, 1, 1)).days) for bound in (date.min, date.max)
    )
    epoch_day = F.greatest(
        min_day, F.least(max_day, floor_div(event_second(ts_column), DAY_SECONDS))
    )
    return F.date_from_unix_date(epoch_day.cast("int"))


def is_in_dates(date_column: Column, dates: Iterable[date]) -> Column:
    """Build an IN predicate on ``dates`` that can be pushed down to a Parquet scan."""
    # Cast from strings: date objects would be converted via the JVM time zone and Julian calendar.
    return date_column.isin([F.lit(str(day)).cast("date") for day in sorted(dates)])


def play_date() -> Column:
    """Return the date of a fact row's start time."""
    return F.col("sp_start_time").cast("date")


def week_start(date_column: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_column, "week")


def calendar_units(timestamp: Column) -> dict[str, Column]:
    """Return the date parts for the time dimension.

    Uses the ISO week but the calendar year. Sunday is weekday 0.
    """
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": F.dayofweek(timestamp) - 1,
    }
