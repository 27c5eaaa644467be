"""Queries for the dashboard's metrics, charts and tables.

Unless noted otherwise, each query covers all dates and the default sources, includes duplicate rows
and treats null costs as 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.jobs.dashboard import Dashboard
from spendlake.operators import histograms, overview, sessions, views
from spendlake.operators.filters import default_range, from_sources, logged_between
from spendlake.sources import tables
from spendlake.sources.lake import create_scratch_lake
from spendlake.sources.scratch import materialize, scratch_path, write_and_read

# Default end date of the "last 30 days" range.
REPORT_DAY = date(2025, 3, 31)


def _default_source_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.requests(spark, data_dir).filter(from_sources(DEFAULT_SOURCES))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request, session, cost, token, turn and cache KPIs for default and all sources."""
    return overview.compute_kpis(
        tables.requests(spark, data_dir), {"default": DEFAULT_SOURCES, "all": ()}
    )


def model_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's request count and share, most used first."""
    return overview.model_usage(_default_source_requests(spark, data_dir))


def model_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top model family's share of requests with that of all other families."""
    return overview.leading_family_share(_default_source_requests(spark, data_dir))


def daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend, grouped by request date rather than log date."""
    return overview.daily_totals(_default_source_requests(spark, data_dir)).drop(
        "requests"
    )


def token_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total input and output token counts."""
    return overview.token_totals(_default_source_requests(spark, data_dir))


def requests_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client application, ignoring the source filter."""
    return overview.source_usage(tables.requests(spark, data_dir))


def top_users_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight users by spend."""
    return overview.top_users(
        _default_source_requests(spark, data_dir), overview.spend_sort_order()
    )


def top_users_by_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight users by request count."""
    top_users = overview.top_users(
        _default_source_requests(spark, data_dir), overview.calls_sort_order()
    )
    return top_users.select("user_name", "requests", "total_cost", "position")


def turns_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of turns per session with about 20 bins."""
    summary = sessions.session_summary(
        tables.requests(spark, data_dir), DEFAULT_SOURCES
    )
    return histograms.turns_histogram(histograms.sessions_by_turns(summary))


def response_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build response time histograms for cache hits and misses with about 20 shared bins."""
    return histograms.response_time_histogram(_default_source_requests(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage from all sources by month, source and model, including all subtotals."""
    return overview.usage_cube(tables.requests(spark, data_dir))


def raw_records_table(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Export the last 30 days of requests with their session turn counts, newest first."""
    in_range = tables.requests(spark, data_dir).filter(
        logged_between(*default_range(today))
    )
    turns = sessions.session_summary(in_range, DEFAULT_SOURCES).select(
        "session_id", "turns"
    )
    table = sessions.build_record_table(
        in_range.filter(from_sources(DEFAULT_SOURCES)), materialize(turns)
    )
    return write_and_read(table, scratch_path(spark, "records"))


def filter_by_turns_and_model(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = DEFAULT_SOURCES,
    models: Sequence[str] = ("orvane-large-3", "orvane-medium-3"),
    turns: tuple[int, int] | None = (2, 5),
) -> DataFrame:
    """Return compact request rows filtered by source, model and session turn count."""
    return sessions.filter_requests(
        tables.requests(spark, data_dir), sources, models, turns
    )


def dashboard_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each dashboard view's date range and source filter."""
    return views.view_kpis(
        tables.views(spark, data_dir), tables.requests(spark, data_dir)
    )


def dashboard_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's caption, distinguishing an empty range from a filter with no matches."""
    return views.view_captions(
        tables.views(spark, data_dir), tables.requests(spark, data_dir)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Publish all dashboard datasets for the last 30 days and return the panel metrics."""
    return _publish_scratch_dashboard(spark, data_dir, today).figures()


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    models: Sequence[str] = ("orvane-medium-3", "orvane-medium-4"),
    turns: tuple[int, int] | None = (2, 50),
) -> DataFrame:
    """Publish the dashboard filtered by model and turn count, and return the detail panels."""
    panels = (
        "model",
        "daily_cost",
        "turns",
        "session_input",
        "session_output",
        "source",
        "caption",
    )
    return _publish_scratch_dashboard(
        spark, data_dir, today, models=models, turns=turns
    ).figures(panels)


def _publish_scratch_dashboard(
    spark: SparkSession, data_dir: str, today: date, **filters
) -> Dashboard:
    """Load all requests into a scratch lake and publish its dashboard for the last 30 days."""
    lake = create_scratch_lake(spark, tables.requests(spark, data_dir))
    dates = default_range(today)
    dashboard = Dashboard(spark, lake.path("dashboard"))
    dashboard.refresh(lake.requests(*dates), *dates, **filters)
    return dashboard
