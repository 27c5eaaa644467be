"""Data quality reports for the logs."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import cleaning, quality
from spendlake.sources import tables


def clean_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that remain after cleaning, and the affected spend, per day."""
    return quality.audit_data_quality(tables.requests(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per request date, showing when each day's metrics are complete."""
    return quality.late_arrivals(tables.requests(spark, data_dir))


def source_precedence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grader traffic that tag precedence attributes to a source shown on the dashboard."""
    return quality.source_precedence(tables.records(spark, data_dir))


def daily_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank lines, invalid lines and clean rows that loading each day would produce."""
    return cleaning.line_counts(
        cleaning.validate_lines(tables.log_lines(spark, data_dir)), "log_date"
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines per rejection reason, with first-seen and last-seen dates."""
    validated_lines = cleaning.validate_lines(tables.log_lines(spark, data_dir))
    return quality.reason_counts(cleaning.bad_lines(validated_lines))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw log fields for schema drift: JSON types, counts and first-seen dates."""
    return quality.field_profile(tables.log_lines(spark, data_dir))


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that were added, removed or repriced when a day was refetched."""
    original = tables.log_lines(spark, data_dir)
    refetched = tables.rerun_lines(spark, data_dir)
    return quality.diff_refetched_lines(original, refetched)
