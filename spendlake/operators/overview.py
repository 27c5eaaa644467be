"""Dashboard KPIs and chart aggregations by model, day, token type, source and user."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import labels
from spendlake.functions.measures import round_money, percent, total
from spendlake.functions.times import month_start
from spendlake.operators.filters import from_sources
from spendlake.operators.summaries import row_number_by, global_window

TOP_USERS = 8
OTHER_FAMILIES = "Others"
INPUT_TOKENS = "Input (prompt)"
OUTPUT_TOKENS = "Output (completion)"
ALL = "ALL"

_CUBE_DIMENSIONS = ("log_month", "source_app", "model")


def selected_total_aggregates(is_selected: Column, prefix: str = "") -> list[Column]:
    """Return aggregates over a session's selected rows, used as input to `kpi_aggregates`."""
    return [
        F.count_if(is_selected).alias(f"{prefix}requests"),
        F.count_if(is_selected & F.col("cache_hit")).alias(f"{prefix}cache_hits"),
        F.sum(F.when(is_selected, F.col("cost_usd"))).alias(f"{prefix}cost_usd"),
        F.sum(F.when(is_selected, F.col("total_tokens"))).alias(
            f"{prefix}total_tokens"
        ),
    ]


def kpi_aggregates(prefix: str = "") -> list[Column]:
    """Return KPI aggregates over per-session rows with `turns` and `selected_total_aggregates`."""
    is_selected = F.col(f"{prefix}requests") > 0
    request_count = total(f"{prefix}requests")
    session_count = F.count_if(is_selected)
    cost = total(f"{prefix}cost_usd")
    return [
        request_count.alias("requests"),
        session_count.alias("sessions"),
        cost.alias("cost_usd"),
        total(f"{prefix}total_tokens").alias("total_tokens"),
        F.avg(F.when(is_selected, F.col("turns"))).alias("avg_turns"),
        percent(F.sum(f"{prefix}cache_hits"), request_count).alias("cache_hit_pct"),
        F.coalesce(F.try_divide(cost, session_count), F.lit(0.0)).alias(
            "cost_per_session"
        ),
    ]


def compute_kpis(
    requests: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute one row of KPIs per named source selection in a single scan.

    A session's turns count all its requests, so filtering out a source does not reduce them.
    """
    prefixes = {name: f"choice{index}_" for index, name in enumerate(selections)}
    total_aggs = [
        column
        for name, sources in selections.items()
        for column in selected_total_aggregates(from_sources(sources), prefixes[name])
    ]
    kpi_structs = [
        F.struct(F.lit(name).alias("selection"), *kpi_aggregates(prefix))
        for name, prefix in prefixes.items()
    ]
    sessions_df = requests.groupBy("session_id").agg(
        F.count("*").alias("turns"), *total_aggs
    )
    return sessions_df.agg(F.array(*kpi_structs).alias("figures")).select(
        F.inline("figures")
    )


def model_usage(requests: DataFrame) -> DataFrame:
    """Return each model's request count, share of all requests and rank."""
    return rank_models(requests.groupBy("model").agg(F.count("*").alias("requests")))


def rank_models(counts_df: DataFrame) -> DataFrame:
    """Add share and rank columns to per-model `requests` counts."""
    return counts_df.select(
        "*", _share_of_requests(), row_number_by(F.desc("requests"), "model")
    )


def leading_family_share(requests: DataFrame) -> DataFrame:
    """Return request counts and shares for the top model family and all others combined."""
    families_df = (
        requests.groupBy("model")
        .count()
        .groupBy(labels.model_family("model").alias("family"))
        .agg(F.sum("count").alias("requests"))
        .select("*", row_number_by(F.desc("requests"), "family"))
    )
    family_label = F.when(F.col("position") == 1, F.col("family")).otherwise(
        OTHER_FAMILIES
    )
    counts_df = families_df.groupBy(family_label.alias("family")).agg(
        F.sum("requests").alias("requests")
    )
    return counts_df.select("*", _share_of_requests())


def daily_totals(requests: DataFrame) -> DataFrame:
    """Aggregate request count and cost by request date, for batch or streaming input."""
    dated_df = requests.filter(F.col("request_date").isNotNull())
    return dated_df.groupBy("request_date").agg(
        F.count("*").alias("requests"), total("cost_usd").alias("cost_usd")
    )


def token_totals(requests: DataFrame) -> DataFrame:
    """Return two rows: total input tokens and total output tokens."""
    totals_df = requests.agg(
        total("prompt_tokens").alias(INPUT_TOKENS),
        total("completion_tokens").alias(OUTPUT_TOKENS),
    )
    return totals_df.unpivot([], None, "token_type", "tokens")


def source_usage(requests: DataFrame) -> DataFrame:
    """Return each client application's request count and rank."""
    return rank_sources(
        requests.groupBy("source_app").agg(F.count("*").alias("requests"))
    )


def rank_sources(counts_df: DataFrame) -> DataFrame:
    """Add a rank column to per-source `requests` counts."""
    return counts_df.select("*", row_number_by(F.desc("requests"), "source_app"))


def user_totals(requests: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate cost and request count of a batch or stream by user and optional periods."""
    return requests.groupBy(*periods, "user_name").agg(
        total("cost_usd").alias("total_cost"), F.count("*").alias("requests")
    )


def spend_sort_order() -> list[Column]:
    """Return sort expressions that order `user_totals` by descending spend."""
    return [round_money("total_cost").desc(), F.col("user_name")]


def calls_sort_order() -> list[Column]:
    """Return sort expressions that order `user_totals` by descending request count."""
    return [F.desc("requests"), F.col("user_name")]


def top_users(
    requests: DataFrame, order_by: Sequence[Column], count: int = TOP_USERS
) -> DataFrame:
    """Return the top `count` users by `spend_sort_order` or `calls_sort_order`."""
    return rank_top_users(user_totals(requests), order_by, count)


def rank_top_users(
    totals_df: DataFrame, order_by: Sequence[Column], count: int = TOP_USERS
) -> DataFrame:
    """Rank the top `count` rows of `user_totals`. Each task keeps only its local top rows."""
    return (
        totals_df.orderBy(*order_by).limit(count).select("*", row_number_by(*order_by))
    )


def usage_cube(requests: DataFrame) -> DataFrame:
    """Aggregate usage by month, source and model, with all subtotals and exact distinct counts.

    Sessions and users are cubed separately and joined. Counting both in one cube would expand every
    request 24 times; this way only rows pre-aggregated by session or user are expanded, 8 times.
    """
    monthly_df = requests.withColumns(
        {"log_month": month_start("log_date"), "requests": F.lit(1)}
    )
    join_keys = ["rolled_up", *_CUBE_DIMENSIONS]
    sessions_df = _cube(monthly_df, "session_id", "sessions").select(
        *join_keys, "sessions"
    )
    joined_df = _cube(monthly_df, "user_name", "users").join(sessions_df, join_keys)
    return joined_df.select(
        *join_keys, "requests", "sessions", "users", "total_tokens", "cost_usd"
    )


def _cube(monthly_df: DataFrame, distinct_col: str, count_alias: str) -> DataFrame:
    sums = [
        total(name).alias(name) for name in ("requests", "total_tokens", "cost_usd")
    ]
    preaggregated_df = monthly_df.groupBy(*_CUBE_DIMENSIONS, distinct_col).agg(*sums)
    cube_df = preaggregated_df.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("rolled_up"),
        F.count_distinct(distinct_col).alias(count_alias),
        *sums,
    )
    month_text = F.substring(F.col("log_month").cast("string"), 1, 7)
    return cube_df.withColumn("log_month", month_text).fillna(ALL, _CUBE_DIMENSIONS)


def _share_of_requests() -> Column:
    return percent("requests", F.sum("requests").over(global_window())).alias(
        "share_pct"
    )
