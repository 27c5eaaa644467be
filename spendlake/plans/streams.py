"""Queries that replay a full table through a streaming job in batches, restarting in between."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.functions.measures import total
from spendlake.operators.filters import from_sources
from spendlake.sources import tables
from spendlake.sources.day_table import DayTable
from spendlake.sources.lake import Lake
from spendlake.sources.scratch import scratch_path
from spendlake.sources.versioned_table import VersionedTable
from spendlake.streaming import ingest, retries, totals
from spendlake.streaming.replay import replay_days, replay_lines, replay_rows


def _replay_to_table(
    df: DataFrame,
    batch_by: str,
    start_job: Callable[[DataFrame, VersionedTable, str], StreamingQuery],
) -> DataFrame:
    base_path = scratch_path(df.sparkSession, "totals")
    table = VersionedTable(df.sparkSession, f"{base_path}/table")
    replay_rows(
        df, batch_by, lambda stream: start_job(stream, table, f"{base_path}/checkpoint")
    )
    return table.read()


def _replay_to_lake(
    spark: SparkSession, data_dir: str, start_job: Callable[[Lake, str], StreamingQuery]
) -> Lake:
    lake = Lake(spark, scratch_path(spark, "lake"))
    lines = tables.log_lines(spark, data_dir)
    replay_lines(lines, lake.raw, lambda: start_job(lake, lake.path("checkpoint")))
    return lake


def _default_source_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.requests(spark, data_dir).filter(from_sources(DEFAULT_SOURCES))
    return requests.select("log_date", "request_date", "user_name", "cost_usd")


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily cost totals as requests arrive."""
    return _replay_to_table(
        _default_source_spend(spark, data_dir), "log_date", totals.track_daily_cost
    )


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month's top eight users by spend as requests arrive."""
    return _replay_to_table(
        _default_source_spend(spark, data_dir), "log_date", totals.track_top_users
    )


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each session's turn count, cost and latest model from raw records."""
    return _replay_to_table(
        tables.records(spark, data_dir), "record_id", totals.track_sessions
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered requests in a stream while keeping corrected versions."""
    requests = tables.requests(spark, data_dir).select(
        "log_date", *retries.VERSION_COLUMNS
    )
    sink_path = scratch_path(spark, "passed")
    checkpoint = scratch_path(spark, "checkpoint")
    start_job = partial(retries.drop_retries, path=sink_path, checkpoint=checkpoint)
    replay_rows(requests, "log_date", start_job)
    return (
        spark.read.schema(requests.schema)
        .parquet(sink_path)
        .select(*retries.VERSION_COLUMNS)
    )


def stream_drop_retries_bounded(
    spark: SparkSession, data_dir: str, lookback_days: int = 1
) -> DataFrame:
    """Deduplicate streamed requests against the same day and the preceding `lookback_days` days."""
    requests = tables.requests(spark, data_dir).select(
        "request_id", "log_date", "session_id", "start_time", "total_tokens", "cost_usd"
    )
    sink = DayTable(spark, scratch_path(spark, "passed"), requests.schema)
    checkpoint = scratch_path(spark, "checkpoint")
    replay_days(
        requests,
        lambda df: retries.drop_recent_retries(df, sink, checkpoint, lookback_days),
    )
    return sink.read()


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log file once as it arrives, and return the clean store."""
    clean = _replay_to_lake(spark, data_dir, ingest.append_new_files).clean.read()
    return clean.select(
        "log_date",
        "request_id",
        "session_id",
        "user_name",
        "model_full",
        "cost_usd",
        "total_tokens",
        "start_time",
    )


def stream_day_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild partitions as late files arrive, and return stored turns per day and session."""
    lake = _replay_to_lake(spark, data_dir, ingest.rebuild_touched_days)
    stored_requests = ingest.clean_with_turns(lake).read()
    return stored_requests.groupBy("log_date", "session_id").agg(
        F.count("*").alias("requests"),
        F.min("turns").alias("min_turns"),
        F.max("turns").alias("max_turns"),
        total("cost_usd").alias("cost_usd"),
    )
