"""Event times as ``timestamp_ntz`` in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_TIME_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d+Z\z"
TIME_PATTERN = (
    r"^ *\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)
OFFSET_PATTERN = r":[\d.]+([+-][\d:]+)"
_EPOCH = "1970-01-01 00:00:00"


def utc_literal(text: str) -> Column:
    """Build a UTC timestamp literal from text such as ``2023-06-07`` or ``2023-06-07 12:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def event_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC, truncated to microseconds; null if invalid.

    The format is validated first because a cast also accepts a bare year or time of day. The cast
    ignores UTC offsets, so they are applied separately to the few values that have one.
    """
    local_time = text.try_cast("timestamp_ntz")
    source_tz = F.concat(F.lit("UTC"), F.regexp_extract(text, OFFSET_PATTERN, 1))
    utc_time = F.convert_timezone(source_tz, F.lit("UTC"), local_time)
    return F.when(text.rlike(_STANDARD_TIME_PATTERN), local_time).when(
        text.rlike(TIME_PATTERN), utc_time
    )


def since_pushdown_filter(text: Column, since: str) -> Column:
    """Build a prefilter on the raw string that keeps every ``event_time`` >= ``since`` (UTC).

    Parquet can use it to skip row groups. The one-day margin covers any UTC offset.
    """
    day_before = F.date_sub(utc_literal(since).cast("date"), 1).cast("string")
    return (text >= day_before) | text.startswith(" ")


def sortable_date_string(timestamp: Column) -> Column:
    """Format the date as a sortable string, clamped to years 1-9999. Null maps to the minimum."""
    min_date, max_date = (
        F.lit(day).cast("date") for day in ("0001-01-01", "9999-12-31")
    )
    return F.least(F.greatest(timestamp.cast("date"), min_date), max_date).cast(
        "string"
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(
        (timestamp - utc_literal(_EPOCH)).cast("decimal(18,6)") / bucket_seconds
    ).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return ((timestamp - utc_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )
