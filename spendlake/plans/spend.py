"""Spend attribution queries across all dates and sources."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import conversations, spend
from spendlake.sources import tables


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per source, with a 7-day moving average and month-to-date total."""
    return spend.cost_trend(tables.requests(spark, data_dir))


def spend_by_api_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per API key, with each key's most active user."""
    return spend.spend_by_key(tables.records(spark, data_dir))


def spend_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per request tag, both in full and split evenly across each request's tags."""
    return spend.spend_by_tag(tables.records(spark, data_dir))


def shared_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer teams from users linked by shared API keys, and include each team's spend."""
    return spend.key_sharing_groups(tables.records(spark, data_dir))


def user_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend, with cumulative shares that show how concentrated it is."""
    return spend.spend_concentration(tables.requests(spark, data_dir))


def user_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each user's daily spend, such as those caused by a runaway script."""
    return spend.spend_spikes(tables.requests(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost and latency savings from caching for each model."""
    return spend.cache_savings(tables.requests(spark, data_dir))


def missed_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid requests that exactly duplicate a request from the preceding 24 hours."""
    return conversations.missed_cache_hits(tables.records(spark, data_dir))
