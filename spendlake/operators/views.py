"""Batch metrics for dashboard views, each defined by a date range and a source filter.

Requests are pre-aggregated by day and then equi-joined to views on the date, so no view is compared
with a day outside its range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.functions.times import date_sequence
from spendlake.operators.overview import kpi_aggregates, selected_total_aggregates
from spendlake.sources.scratch import materialize

ALL_SOURCES = "All"
MAX_BROADCAST_VIEW_DAYS = 200_000

_TASKS_PER_DAY = 32


def join_views(
    views: DataFrame, daily: DataFrame, log_dates: DataFrame, *salt_keys: str
) -> DataFrame:
    """Join each view to the `daily` rows in its date range, flagging source matches as `selected`.

    Ranges are first clamped to the bounds of `log_dates`, so oversized ranges add no cost. If the
    exploded views are too large to broadcast, the join is salted on `salt_keys` to spread each
    day's rows across several tasks.
    """
    earliest, latest = log_dates.agg(F.min("log_date"), F.max("log_date")).first()
    start = F.greatest("start_date", F.lit(earliest))
    end = F.least(_effective_end_date(), F.lit(latest))
    view_days = views.withColumn("log_date", F.explode(date_sequence(start, end)))
    # Count explicitly, since Spark's size estimate for this side does not account for the explode.
    if view_days.count() <= MAX_BROADCAST_VIEW_DAYS:
        joined = daily.join(F.broadcast(view_days), "log_date")
    else:
        salted_daily = daily.withColumn(
            "salt", F.pmod(F.hash(*salt_keys), F.lit(_TASKS_PER_DAY))
        )
        salts = F.explode(F.sequence(F.lit(0), F.lit(_TASKS_PER_DAY - 1)))
        salted_views = view_days.withColumn("salt", salts).hint("merge")
        joined = salted_daily.join(salted_views, ["log_date", "salt"]).drop("salt")
    matches_source = F.array_contains("sources", F.col("source_app")).eqNullSafe(True)
    return joined.withColumn("selected", _has_no_source_filter() | matches_source)


def view_kpis(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute exact KPIs for every view. Views with identical filters are computed once."""
    filter_columns = ["start_date", "end_date", "sources"]
    sources = F.array_sort(F.array_distinct(F.coalesce("sources", F.array())))
    views = views.withColumns({"end_date": _effective_end_date(), "sources": sources})
    distinct_filters = views.groupBy(*filter_columns).agg(
        F.min("view_id").alias("choice_id")
    )

    # Each session has few rows after aggregation. Repartition by session before the join fans them
    # out per filter, to avoid shuffling the larger result.
    session_days = (
        requests.groupBy("session_id", "log_date", "source_app")
        .agg(*selected_total_aggregates(F.lit(True)))
        .repartition("session_id")
    )
    measures = ["requests", "cache_hits", "cost_usd", "total_tokens"]
    kpis = (
        join_views(distinct_filters, session_days, requests, "session_id")
        .groupBy("session_id", "choice_id")
        .agg(
            F.sum("requests").alias("turns"),
            *(
                F.sum(F.when(F.col("selected"), F.col(name))).alias(name)
                for name in measures
            ),
        )
        .groupBy("choice_id")
        .agg(*kpi_aggregates())
    )
    zero_fill_columns = ["requests", "sessions", "cost_usd", "total_tokens"]
    return (
        views.join(distinct_filters, filter_columns)
        .join(kpis, "choice_id", "left")
        .fillna(0, zero_fill_columns)
        .select("view_id", *zero_fill_columns, "cache_hit_pct", "avg_turns")
    )


def view_captions(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each view's record count, date range and sources, flagging ranges with no data."""
    daily = materialize(requests.groupBy("log_date", "source_app").count())
    view_counts = (
        join_views(views, daily, daily, "source_app")
        .groupBy("view_id")
        .agg(
            total(F.when(F.col("selected"), F.col("count"))).alias("records"),
            F.count_distinct("log_date").alias("days_found"),
        )
    )
    sources_text = F.when(_has_no_source_filter(), ALL_SOURCES).otherwise(
        F.array_join("sources", ", ")
    )
    return (
        views.join(view_counts, "view_id", "left")
        .fillna(0, ["records", "days_found"])
        .select(
            "view_id",
            "records",
            "days_found",
            (F.col("days_found") == 0).alias("no_data"),
            F.concat_ws(" to ", "start_date", _effective_end_date()).alias(
                "range_text"
            ),
            sources_text.alias("sources_text"),
        )
    )


def _effective_end_date() -> Column:
    return F.coalesce("end_date", "start_date")


def _has_no_source_filter() -> Column:
    return F.col("sources").isNull() | (F.array_size("sources") == 0)
