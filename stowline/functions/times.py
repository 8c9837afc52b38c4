"""Arithmetic and formatting for timezone-naive (``timestamp_ntz``) timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these timestamps through the session
time zone, which shifts values in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_time_range(time: Column, start: datetime, end: datetime) -> Column:
    """Check whether ``time`` is in ``[start, end)``. Supports Parquet predicate pushdown."""
    return (time >= timestamp_ntz_lit(start)) & (time < timestamp_ntz_lit(end))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def elapsed_time(start: Column, end: Column, unit_seconds: int = 1) -> Column:
    """Return the unrounded duration from ``start`` to ``end`` in units such as ``HOUR``."""
    return seconds_between(start, end).cast("double") / unit_seconds


def age_in_days(since: Column, as_of: datetime) -> Column:
    """Return the age in days to two places. Decimal arithmetic rounds ties away from zero."""
    return F.round(seconds_between(since, timestamp_ntz_lit(as_of)) / DAY, 2).cast(
        "double"
    )


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def format_short_date(time: Column) -> Column:
    """Format a timestamp as a short date, e.g. ``07/31/24``."""
    return _format_two_digit_fields(
        "/", F.month(time), F.dayofmonth(time), F.year(time) % 100
    )


def clock_time(time: Column) -> Column:
    """Format a timestamp as 12-hour time, e.g. ``03:47:05 PM``."""
    return _format_12_hour_time(time, F.minute(time))


def clock_time_with_month(time: Column) -> Column:
    """Format the time with the month in place of the minute, matching the original edition."""
    return _format_12_hour_time(time, F.month(time))


def _format_12_hour_time(time: Column, middle_field: Column) -> Column:
    hour = F.hour(time)
    formatted_time = _format_two_digit_fields(
        ":", (hour + 11) % 12 + 1, middle_field, F.second(time)
    )
    return F.concat(formatted_time, F.when(hour < 12, " AM").otherwise(" PM"))


def _format_two_digit_fields(separator: str, *fields: Column) -> Column:
    first, second, third = (F.lpad(field.cast("string"), 2, "0") for field in fields)
    return F.concat(first, F.lit(separator), second, F.lit(separator), third)
