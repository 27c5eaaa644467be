"""Filter predicates for the dashboard. An empty selection matches all rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.sources import days

DEFAULT_RANGE_DAYS = 30


def default_range(today: date) -> tuple[date, date]:
    """Return the dashboard's default start and end dates."""
    return today - timedelta(days=DEFAULT_RANGE_DAYS), today


def resolve_date_range(start: date | None, end: date | None) -> tuple[date, date]:
    """Fill in missing bounds: `start` alone selects one day, and no `start` uses `default_range`."""
    return (start, end or start) if start else default_range(end or days.today())


def logged_between(start: date, end: date) -> Column:
    """Match rows from log files dated `start` through `end`, inclusive."""
    return F.col("log_date").between(start, end)


def from_sources(sources: Sequence[str]) -> Column:
    """Match rows from any of the given client applications."""
    return _optional_isin("source_app", sources)


def for_models(models: Sequence[str]) -> Column:
    """Match rows for any of the given models."""
    return _optional_isin("model", models)


def has_session() -> Column:
    """Match rows that have a session id. Rows without one all share the id ''."""
    return F.col("session_id") != ""


def _optional_isin(col_name: str, values: Sequence[str]) -> Column:
    return F.col(col_name).isin(*values) if values else F.lit(True)
