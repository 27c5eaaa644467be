"""Date helpers. Date lists are bounded by the calendar, so they are safe to hold on the driver."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def yesterday() -> date:
    """Return the last complete day in UTC."""
    return today() - timedelta(days=1)


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if `start > end`."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def distinct_log_dates(df: DataFrame) -> list[date]:
    """Return the distinct `log_date` values in ascending order."""
    return sorted(row.log_date for row in df.select("log_date").distinct().collect())


def rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each `log_date` present in `df`."""
    return dict(df.groupBy("log_date").count().collect())


def logged_on(days: Iterable[date]) -> Column:
    """Build a `log_date IN (...)` predicate that allows partition and row group pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"log_date IN ({date_literals})") if date_literals else F.lit(False)
