"""Estimates from Spark's mergeable sketches, for date ranges too large to shuffle by session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.times import month_start
from spendlake.operators.load import PERCENTILES
from spendlake.operators.views import join_views

# 2**14 registers use at most 16 kB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# A frequent-items sketch with M counters has an error of at most 3.5 / M of the total row count.
_COUNTER_ERROR = 3.5
_MERGE_BUCKETS = 256

_DISTINCT_COUNT_COLUMNS = {"sessions": "session_id", "users": "user_name"}


def build_hll_sketches(requests: DataFrame, period: Column | str) -> DataFrame:
    """Count `requests` and build HLL sketches of `sessions` and `users` per period and source."""
    # Hash values first because the sketch ignores empty strings, and '' counts as a session.
    sketch_aggs = [
        F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return requests.groupBy(period, "source_app").agg(
        F.count("*").alias("requests"), *sketch_aggs
    )


def estimate_monthly_uniques(requests: DataFrame) -> DataFrame:
    """Estimate distinct sessions and users per month and source."""
    sketches_df = build_hll_sketches(
        requests, month_start("log_date").alias("month_start")
    )
    estimates = {
        f"{name}_est": F.hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS
    }
    return sketches_df.withColumns(estimates).drop(*_DISTINCT_COUNT_COLUMNS)


def estimate_view_uniques(views: DataFrame, daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct sessions and users per view, from `build_hll_sketches` by `log_date`."""
    estimates = {
        f"{name}_est": F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in _DISTINCT_COUNT_COLUMNS
    }
    estimates_df = (
        join_views(views, daily_sketches_df, daily_sketches_df)
        .filter("selected")
        .groupBy("view_id")
        .agg(
            F.sum("requests").alias("requests"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
    )
    return views.select("view_id").join(estimates_df, "view_id", "left").fillna(0)


def daily_latency(requests: DataFrame) -> DataFrame:
    """Estimate daily response time percentiles, separately for cache hits and misses."""
    quantiles = list(PERCENTILES.values())
    daily_df = (
        requests.filter(F.col("duration_s") >= 0)
        .groupBy("log_date", "cache_hit")
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx("duration_s", quantiles, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    percentile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return daily_df.withColumns(percentile_cols).drop("estimates")


def find_heavy_hitter_sessions(
    requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every session with over `min_share` of all requests, and none with under half of that.

    Uses one scan and does not shuffle session ids: each task builds a frequent-items sketch that is
    accurate to a quarter of `min_share`, and the sketches are merged in two stages.
    """
    tolerance = min_share / 4
    num_counters = int(_COUNTER_ERROR / tolerance) + 1
    top_k = int(2 / min_share) + 1
    partial_sketches_df = requests.groupBy(F.spark_partition_id() % _MERGE_BUCKETS).agg(
        F.count("*").alias("requests"),
        F.expr(f"approx_top_k_accumulate(session_id, {num_counters})").alias("sketch"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("requests").alias("all_requests"),
        F.expr(f"approx_top_k_estimate({merge_expr}, {top_k})").alias("sessions"),
    )
    candidates_df = merged_df.select(
        F.inline("sessions").alias("session_id", "turns_est"), "all_requests"
    )
    return candidates_df.filter(
        F.col("turns_est") >= F.col("all_requests") * (min_share - tolerance)
    )
