"""Run SQL directly against the lake's files, without a database server."""

from pyspark.sql import DataFrame

from spendlake.sources.lake import Lake


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement against the `clean_requests` and `quarantined_lines` views.

    Both views have a `log_date` column, and filtering on it enables partition pruning.
    """
    lake.requests().createOrReplaceTempView("clean_requests")
    lake.quarantine.read().createOrReplaceTempView("quarantined_lines")
    return lake.spark.sql(statement)
