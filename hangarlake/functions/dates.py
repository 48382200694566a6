"""Date and time expressions. Days and months are derived from timestamps in UTC, regardless of session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# By default, Spark writes JSON timestamps with millisecond precision in the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def quarter_label(date_col: Column | str) -> Column:
    """Return the quarter of a date as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def quarter_range(year: int, quarter: str) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates of a quarter such as ``(2019, "Q1")``."""
    quarter_num = int(quarter.removeprefix("Q"))
    return date(year, 3 * quarter_num - 2, 1), date(
        year + quarter_num // 4, 3 * quarter_num % 12 + 1, 1
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
