"""Date and time helpers. Timestamps are TIMESTAMP_NTZ in UTC, regardless of session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any time zone; return null if invalid."""
    return F.when(
        text.rlike(f"^{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC; return null if invalid.

    Fractional seconds and the UTC offset are optional.
    """
    local_time = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(has_offset, local_time - offset).otherwise(local_time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds with microsecond precision; negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the timestamp's bucket index. `bucket_size` must be a whole number of seconds."""
    elapsed_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast("bigint")
    return F.floor(elapsed_seconds / int(bucket_size.total_seconds()))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def date_sequence(start: Column, end: Column) -> Column:
    """Return all dates from `start` to `end` inclusive, or null if the range is reversed."""
    return F.when(start <= end, F.sequence(start, end))
