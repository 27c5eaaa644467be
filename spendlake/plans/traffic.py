"""Exact and sketch-based load, latency and adoption metrics across all sources."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.jobs.rollups import DailyUniques
from spendlake.operators import adoption, load, sketches
from spendlake.sources import tables
from spendlake.sources.days import distinct_log_dates
from spendlake.sources.scratch import scratch_path


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per model, separately for cache hits and misses."""
    return load.latency_percentiles(tables.requests(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per day, for sizing the gateway."""
    return load.peak_concurrency(tables.requests(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request load by day of week and hour."""
    return load.hourly_profile(tables.requests(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users and new users over the full history."""
    return adoption.active_users(tables.request_history(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return adoption.retention_cohorts(tables.request_history(spark, data_dir))


def approx_unique_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and users per month and source over the full history."""
    return sketches.estimate_monthly_uniques(tables.request_history(spark, data_dir))


def approx_view_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate every view's distinct sessions and users from them."""
    requests = tables.requests(spark, data_dir)
    uniques = DailyUniques(spark, scratch_path(spark, "daily-uniques"))
    uniques.refresh(requests, distinct_log_dates(requests))
    return uniques.answer(tables.views(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency, separately for cache hits and misses."""
    return sketches.daily_latency(tables.requests(spark, data_dir))


def approx_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter session IDs whose request counts skew the session metrics."""
    return sketches.find_heavy_hitter_sessions(tables.requests(spark, data_dir))
