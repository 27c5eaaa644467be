"""Maintenance jobs that query, repair, aggregate or archive an existing clean store."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake import schema
from spendlake.jobs import merge, tiering
from spendlake.jobs.message_store import MessageStore
from spendlake.jobs.rollups import DailyRollup, SessionTable
from spendlake.jobs.sql import run_sql
from spendlake.jobs.warehouse import Warehouse
from spendlake.operators import cleaning, duplicates
from spendlake.operators.filters import default_range
from spendlake.plans.dashboard import REPORT_DAY
from spendlake.sources import tables
from spendlake.sources.day_table import DayTable
from spendlake.sources.days import distinct_log_dates
from spendlake.sources.lake import Lake, create_scratch_lake
from spendlake.sources.scratch import application_folder, scratch_path

log = logging.getLogger(__name__)

MONTHLY_BILL_SQL = """
SELECT trunc(log_date, 'month') AS month_start,
       IF(contains(model_full, '/'), substring_index(model_full, '/', 1), '') AS provider,
       count(*) AS requests,
       count(DISTINCT user_name) AS users,
       sum(total_tokens) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM clean_requests
GROUP BY ALL
"""


def _lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    historical = tables.early_requests(spark, data_dir)
    current = tables.requests(spark, data_dir)
    return create_scratch_lake(spark, historical, current)


def date_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 12, 20),
    end: date = date(2025, 1, 10),
) -> DataFrame:
    """Read a date range from the clean store, handling missing partitions and legacy schemas."""
    return _lake_with_history(spark, data_dir).clean.read(start, end)


def sql_over_clean_store(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_BILL_SQL
) -> DataFrame:
    """Run SQL against the clean store's files; defaults to the monthly bill per provider."""
    return run_sql(
        create_scratch_lake(spark, tables.requests(spark, data_dir)), statement
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests deduplicated within each day, and return them with their occurrence counts."""
    store = DayTable(
        spark, scratch_path(spark, "deduplicated"), schema.REQUESTS_WITH_COPIES
    )
    store.append(duplicates.drop_daily_copies(tables.requests(spark, data_dir)))
    return store.read().select(
        "log_date",
        "request_id",
        "copies",
        "session_id",
        "user_name",
        "total_tokens",
        "cost_usd",
    )


def upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched records into the clean store, and return its requests with merge outcomes."""
    lake = create_scratch_lake(spark, tables.requests(spark, data_dir))
    changes = merge.upsert(lake, tables.log_lines(spark, data_dir))
    merged = lake.clean.read().select(
        "request_id", "log_date", "total_tokens", "cost_usd"
    )
    return merged.join(changes, "request_id", "left").fillna(duplicates.KEPT, "outcome")


def incremental_session_table(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Build the session table from history, recent days and today, with one increment retried."""
    requests = tables.requests(spark, data_dir)
    day, (cutoff, _) = F.col("log_date"), default_range(today)
    history = day < cutoff
    recent = (day >= cutoff) & (day < today)
    latest = day >= today
    sessions = SessionTable(spark, scratch_path(spark, "sessions"))
    for batch_filter in (history, recent, recent, latest):
        sessions.apply(requests.filter(batch_filter))
    return sessions.read()


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rollup, then refresh it incrementally from new and replaced daily files."""
    requests = tables.requests(spark, data_dir)
    lines = tables.log_lines(spark, data_dir)
    rollup = DailyRollup(spark, scratch_path(spark, "daily-rollup"))
    rollup.refresh(requests, distinct_log_dates(requests))
    rollup.refresh(cleaning.clean_requests(lines), distinct_log_dates(lines))
    return rollup.read()


def archive_cold_days(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Archive days before the dashboard's range into monthly partitions, and list both tiers."""
    lake = _lake_with_history(spark, data_dir)
    tiering.archive_before(lake, default_range(today)[0])
    # The job leaves deletion to the lake's owner. We created this lake, so it is safe to clean up.
    for folder in lake.clean.unused_folders():
        application_folder(spark).remove_inside(folder)
    return tiering.get_tier_inventory(lake)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical and current requests, retry one load, and return dimension member totals."""
    historical = tables.early_requests(spark, data_dir)
    current = tables.requests(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for load_id, requests in (1, historical), (2, current), (2, current):
        warehouse.load(load_id, requests)
    return warehouse.member_totals()


def store_messages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated messages, and return each record's reconstructed message list."""
    store = MessageStore(spark, scratch_path(spark, "messages"))
    log.info("%s", store.write(tables.records(spark, data_dir)))
    return store.message_lists()
