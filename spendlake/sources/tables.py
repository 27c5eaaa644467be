"""Readers for the input tables, each a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake import schema

# Fail the query on corrupt or missing files, regardless of the session configuration.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table_schema
    ]
    return spark.range(0, numPartitions=1).select(*null_cols)


def _read(
    spark: SparkSession, data_dir: str, table_schema: StructType, *names: str
) -> DataFrame:
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    return (
        spark.read.schema(table_schema).options(**STRICT_READ_OPTIONS).parquet(*paths)
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned requests."""
    return _read(spark, data_dir, schema.REQUESTS, "interactions")


def early_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the older cleaned requests, inferring the schema from their files."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        f"{data_dir}/early_interactions.parquet"
    )


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read older and current requests together. Columns missing from older files are null."""
    return _read(spark, data_dir, schema.REQUESTS, "early_interactions", "interactions")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned records with their message histories."""
    return _read(spark, data_dir, schema.RECORDS, "spend_records")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of each day's first fetched file."""
    return _read(spark, data_dir, schema.LOG_LINES, "spend_log_lines")


def rerun_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of refetched files."""
    return _read(spark, data_dir, schema.LOG_LINES, "rerun_log_lines")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch runs for both log line tables, including runs that returned no data."""
    return _read(spark, data_dir, schema.FETCH_RUNS, "extract_runs")


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filters selected by dashboard users."""
    return _read(spark, data_dir, schema.VIEWS, "dashboard_views")


def task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task labels that annotators assigned to some sessions' first questions."""
    return _read(spark, data_dir, schema.TASK_LABELS, "session_task_labels")
