"""Parsing, durations, calendar columns and period filters for wall-clock timestamps.

Trip timestamps are `timestamp_ntz` and are never converted to instants here, so results do not depend on the
session time zone or on daylight saving time.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    quarter,
    replace,
    substring,
    trunc,
    when,
)

MINUTE = 60
HOUR = 3600

_COMMON_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00"
)
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Matches `yyyy-MM-dd HH:mm:ss` for valid dates and times only.
TIME_PATTERN = (
    f"(?:(?!0000)[0-9]{{4}}-(?:{_COMMON_DAY})|(?:{_LEAP_YEAR})-02-29) {_TIME_OF_DAY}"
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null for any other input."""
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`, truncating fractional milliseconds.

    Values outside the years 1 to 9999 become null.
    """
    valid_millis = when(millis.between(*_EPOCH_MILLIS_RANGE), millis.try_cast("bigint"))
    return (
        timestamp_literal(date(1970, 1, 1))
        + expr("INTERVAL '0.001' SECOND") * valid_millis
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return the whole milliseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1000).cast("bigint")


def fractional_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Return the unrounded number of units from `start` to `end`."""
    return seconds_between(start, end) / unit_seconds


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Return the number of units from `start` to `end`, truncated toward zero."""
    return fractional_units_between(start, end, unit_seconds).cast("bigint")


def boundaries_crossed(start: Column, end: Column, unit_seconds: int) -> Column:
    """Count the unit boundaries from `start` to `end`, e.g. 00:00:59 to 00:01:01 crosses one minute boundary."""
    origin = timestamp_literal(date.min)
    return whole_units_between(origin, end, unit_seconds) - whole_units_between(
        origin, start, unit_seconds
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(time.cast("date"), "month")


def period_label(time: Column, granularity: str) -> Column:
    """Format a timestamp as a `month`, `day` or `hour` partition value, such as `2019-10-18T07`."""
    length = {"month": 7, "day": 10, "hour": 13}[granularity]
    return replace(substring(time.cast("string"), 1, length), lit(" "), lit("T"))


def month_columns(time: Column) -> dict[str, Column]:
    """Derive the `trip_year` and `trip_month` columns from a timestamp."""
    return {
        "trip_year": F.year(time).cast("bigint"),
        "trip_month": F.month(time).cast("bigint"),
    }


def calendar_columns(time: Column) -> dict[str, Column]:
    """Derive the year, month and quarter columns, plus a quarter label such as `2019/Q1`."""
    return {
        **month_columns(time),
        "trip_quarter": quarter(time).cast("bigint"),
        "year_quarter": concat(
            F.year(time).cast("string"), lit("/Q"), quarter(time).cast("string")
        ),
    }


def in_date_range(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether `time` is within an inclusive date range, using a predicate that allows data skipping."""
    return (time >= timestamp_literal(start_date)) & (
        time < timestamp_literal(end_date + timedelta(days=1))
    )


def on_day(time: Column, day: date) -> Column:
    """Check whether `time` falls on `day`."""
    return in_date_range(time, day, day)


def in_month(time: Column, year: int, month: int) -> Column:
    """Check whether `time` falls in the given calendar month."""
    next_month = date(year + month // 12, month % 12 + 1, 1)
    return in_date_range(time, date(year, month, 1), next_month - timedelta(days=1))
