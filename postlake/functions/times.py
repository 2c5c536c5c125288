"""Helpers for load and creation timestamps. Dates are always in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Components of a valid load timestamp. Spark's cast is too lenient ('2024', '12:30'), so the format is validated first.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def load_time(etl_date: Column | str = "etl_date") -> Column:
    """Parse a row's load timestamp, returning null if it is malformed. Values without a time zone default to UTC."""
    text = F.trim(etl_date)
    text_with_zone = (
        F.when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(
            _matches_pattern(
                text, f"{_DATE_PATTERN}{_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})"
            ),
            text,
        )
        .when(
            _matches_pattern(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z"))
        )
    )
    return text_with_zone.try_cast("timestamp")


def load_day(etl_date: Column | str = "etl_date") -> Column:
    """Return the UTC date of :func:`load_time`. Only values with an offset need the more expensive timestamp cast."""
    text = F.trim(etl_date)
    is_utc = _matches_pattern(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?")
    has_offset = _matches_pattern(
        text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN
    )
    return F.when(is_utc, text.try_cast("date")).when(
        has_offset, utc_day(text.try_cast("timestamp"))
    )


def creation_seconds(ts: Column | str = "ts") -> Column:
    """Parse the lake's ``ts`` as a post's creation time in epoch seconds. Return null unless it is 1 to 10 digits."""
    text = F.col(ts) if isinstance(ts, str) else ts
    return F.when(_matches_pattern(text, r"\d{1,10}"), text.try_cast("bigint"))


def creation_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of :func:`creation_seconds`."""
    return epoch_day(creation_seconds(ts))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).try_cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_day(F.unix_seconds(timestamp))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY_SECONDS)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def fits_timestamp(seconds: Column) -> Column:
    """Check whether epoch seconds are within the supported timestamp range, about 285,000 years either side of 1970."""
    return seconds.between(-9 * 10**12, 9 * 10**12)


def hourly_rate(delta: Column, start: Column | str, end: Column | str) -> Column:
    """Divide ``delta`` by the hours between two timestamps, returning null if they are equal."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.try_divide(delta * (HOUR_SECONDS * 1e6), elapsed_micros)
