"""Scheduler entry point: load a fetched day and record the outcome in the run log."""

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.jobs import ingest
from spendlake.operators import cleaning
from spendlake.sources.days import distinct_log_dates
from spendlake.sources.lake import Lake
from spendlake.sources.raw_archive import RawArchive
from spendlake.sources.scratch import materialize
from spendlake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
HTTP_OK, FIRST_HTTP_ERROR = 200, 400


def run_log(lake: Lake) -> VersionedTable:
    """Return the run log table: one row per run with its target day, outcome and line counts."""
    return VersionedTable(lake.spark, lake.path("run_log"))


def run_scheduled(
    lake: Lake,
    inbox: RawArchive,
    started_at: datetime,
    day: date | None = None,
    *,
    past_due: bool = False,
    http_status: int | None = HTTP_OK,
) -> None:
    """Load one fetch from the inbox for `day` (default: the UTC day before the run).

    `http_status` is the log server's response status, or None if the fetch timed out. A naive
    `started_at` is treated as UTC.
    """
    started_at = started_at.astimezone(UTC) if started_at.tzinfo else started_at
    run_id = F.lit(int(f"{started_at:%Y%m%d%H%M%S}")).alias("run_id")
    day = day or started_at.date() - timedelta(days=1)
    run_df = lake.spark.range(1).select(
        run_id,
        F.lit(started_at.isoformat()).cast("timestamp_ntz").alias("started_at"),
        F.lit(day).alias("requested_date"),
        F.lit(past_due).alias("past_due"),
        F.lit(http_status).cast("int").alias("http_status"),
    )
    process_runs(lake, run_df, inbox.read([day]).select("*", run_id), in_order=True)


def process_runs(
    lake: Lake, runs_df: DataFrame, lines: DataFrame, in_order: bool = False
) -> None:
    """Process a batch of fetches in one pass, with the same result as processing them sequentially.

    Failed and empty fetches only write a run log entry. All other runs are validated and counted,
    and the latest run for each day is stored. A past-due run still loads only its target day. For
    `in_order`, see `ingest.archive`.
    """
    planned_df = materialize(_plan_runs(runs_df, lines))
    past_due_days = distinct_log_dates(planned_df.filter("past_due"))
    if past_due_days:
        days_str = ", ".join(map(str, past_due_days))
        log.warning(
            "The runs for %s were past due; a backfill finds days they missed.",
            days_str,
        )

    # Each line takes its `log_date` from its run's target day.
    undated_df = lines.drop("log_date")
    loaded_df = planned_df.filter(F.col("outcome") == LOADED).select(
        "run_id", "log_date"
    )
    # Small enough to broadcast: one row per calendar day.
    latest_df = F.broadcast(ingest.get_latest_runs(loaded_df))

    attempt = lake.progress.next_attempt()
    ingest.archive(
        lake,
        undated_df.join(latest_df, "run_id"),
        distinct_log_dates(loaded_df),
        attempt,
        in_order,
    )
    with cleaning.stage_validated_lines(
        undated_df.join(loaded_df, "run_id")
    ) as validated_df:
        ingest.publish(
            lake, validated_df.join(latest_df, ["log_date", "run_id"]), attempt
        )
        entries_df = planned_df.join(
            cleaning.line_counts(validated_df, "run_id"), "run_id", "left"
        )
        run_log(lake).upsert(entries_df.fillna(0), ["run_id"])


def _plan_runs(runs_df: DataFrame, lines: DataFrame) -> DataFrame:
    nonempty_runs_df = lines.select("run_id", F.lit(True).alias("has_lines")).distinct()
    day = F.coalesce("requested_date", F.col("started_at").cast("date") - 1)
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull() | (status >= FIRST_HTTP_ERROR), FAILED)
        .when(F.col("has_lines"), LOADED)
        .otherwise(SKIPPED)
    )
    return runs_df.join(nonempty_runs_df, "run_id", "left").select(
        "run_id", "past_due", day.alias("log_date"), outcome.alias("outcome")
    )
