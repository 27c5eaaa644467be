"""Helpers for summaries with one row per period, source or model, which do not grow with traffic.

Only these low-cardinality summaries are safe to rank or total in an unpartitioned window. For data
with one row per request, session or user, see `spendlake.operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def global_window() -> WindowSpec:
    """Return an unpartitioned window over all rows of a summary."""
    return Window.partitionBy()


def row_number_by(*order_by: Column | str) -> Column:
    """Return the 1-based row number in the given sort order, aliased as `position`."""
    return (
        F.row_number()
        .over(global_window().orderBy(*order_by))
        .cast("bigint")
        .alias("position")
    )


def fill_missing_days(
    daily: DataFrame, key: str, date_col: str, value_col: str, days: Column
) -> DataFrame:
    """Return one row per `key` and date in the `days` array, filling missing `value_col` with 0."""
    values_by_date = F.map_from_entries(F.collect_list(F.struct(date_col, value_col)))
    daily_value = F.try_element_at("amounts", F.col(date_col))
    return (
        daily.withColumn("days", days)
        .groupBy(key)
        .agg(F.any_value("days").alias("days"), values_by_date.alias("amounts"))
        .withColumn(date_col, F.explode("days"))
        .select(key, date_col, F.coalesce(daily_value, F.lit(0)).alias(value_col))
    )
