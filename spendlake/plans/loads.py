"""Ingestion queries that load raw log lines into a scratch lake and report the resulting state."""

from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.jobs import exports, ingest, schedule
from spendlake.sources import tables
from spendlake.sources.days import distinct_log_dates, logged_on
from spendlake.sources.lake import DayStatus, Lake, create_scratch_lake


def _raw_line_counts(lake: Lake) -> DataFrame:
    return lake.raw.read().groupBy("log_date").agg(F.count("*").alias("raw_lines"))


def _clean_totals(lake: Lake) -> DataFrame:
    totals = [F.count("*").alias("clean_rows"), total("cost_usd").alias("cost_usd")]
    return lake.clean.read().groupBy("log_date").agg(*totals)


def _join_daily_metrics(days: DataFrame, *metrics: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, "log_date", "left"), metrics, days)


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every fetched day, and return the clean store."""
    lake = create_scratch_lake(spark)
    lines = tables.log_lines(spark, data_dir)
    ingest.ingest(lake, lines, distinct_log_dates(lines))
    return lake.clean.read()


def raw_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw lines unchanged, and return each stored daily partition's size and checksum."""
    lake = create_scratch_lake(spark)
    lake.raw.replace_days(tables.log_lines(spark, data_dir))
    folder = F.concat(
        F.lit("raw/"), F.translate(F.col("log_date").cast("string"), "-", "/")
    )
    stats = lake.raw.checksums()
    return stats.select(
        "log_date", folder.alias("folder"), "line_count", "byte_count", "checksum"
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail a load, and return them with their rejection reasons."""
    lake = create_scratch_lake(spark)
    ingest.quarantine(lake, tables.log_lines(spark, data_dir))
    return lake.quarantine.read()


def strict_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day in all-or-nothing mode, and report which days failed due to invalid lines."""
    lake = create_scratch_lake(spark)
    lines = tables.log_lines(spark, data_dir)
    ingest.ingest(
        lake, lines, distinct_log_dates(lines), strict=True, keep_line_ids=True
    )

    is_failed = logged_on(lake.progress.attempts(DayStatus.FAILED))
    status = F.when(is_failed, DayStatus.FAILED.value).otherwise(DayStatus.LOADED.value)
    bad_line_aggs = [
        F.count("*").alias("bad_lines"),
        F.min("line_id").alias("first_bad_line_id"),
    ]
    bad_line_stats = lake.quarantine.read().groupBy("log_date").agg(*bad_line_aggs)
    days = _raw_line_counts(lake).select(
        "log_date", status.alias("status"), "raw_lines"
    )
    report = _join_daily_metrics(
        days, bad_line_stats, _clean_totals(lake).drop("cost_usd")
    )
    return report.fillna(0, ["bad_lines", "clean_rows"])


def scheduled_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded fetch through the scheduled job, and return the run log."""
    lake = create_scratch_lake(spark)
    lines = tables.log_lines(spark, data_dir).unionByName(
        tables.rerun_lines(spark, data_dir)
    )
    schedule.process_runs(lake, tables.fetch_runs(spark, data_dir), lines)
    return schedule.run_log(lake).read()


def rerun_overwrites_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, overwrite the refetched partitions, and return per-day statistics."""
    lake = create_scratch_lake(spark)
    lines = tables.log_lines(spark, data_dir)
    reruns = tables.rerun_lines(spark, data_dir)
    ingest.ingest(lake, lines, distinct_log_dates(lines))
    ingest.apply_reruns(lake, reruns)

    latest_runs = ingest.get_latest_runs(reruns).withColumnRenamed("run_id", "rerun_id")
    report = _join_daily_metrics(
        _raw_line_counts(lake), latest_runs, _clean_totals(lake)
    )
    report = report.fillna(0, ["clean_rows", "cost_usd"])
    return report.select("log_date", "rerun_id", "raw_lines", "clean_rows", "cost_usd")


def backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 4, 21),
) -> DataFrame:
    """Backfill the clean store from the fetched lines, and report which days are still missing."""
    lake = create_scratch_lake(spark)
    lines = tables.log_lines(spark, data_dir)
    lake.clean.append(tables.requests(spark, data_dir))
    report = ingest.backfill(lake, start, end, partial(ingest.ingest, lake, lines))

    statuses = [(day, status) for status, days in vars(report).items() for day in days]
    schema = pa.schema({"log_date": pa.date32(), "status": pa.string()})
    status_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in statuses], schema
    )
    return _join_daily_metrics(
        spark.createDataFrame(status_table), _clean_totals(lake)
    ).fillna(0)


def session_turns_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the daily JSON Lines files to Parquet, adding per-file session turn counts."""
    lake = create_scratch_lake(spark)
    lake.raw.replace_days(tables.log_lines(spark, data_dir))
    return exports.export_flat_log(lake.raw.read(), lake.path("flat_log"))
