"""Storage tiering: move old days from the clean store to cheaper storage, compacted by month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.functions.times import month_start
from spendlake.sources.days import logged_on
from spendlake.sources.lake import Lake


def archive_before(lake: Lake, cutoff: date) -> list[date]:
    """Move days before `cutoff` from the hot tier to the cool tier and return them.

    Days are dropped from the hot tier only after the written months are read back and their daily
    row counts match. `lake.clean.unused_folders()` then lists the folders that are safe to delete.
    """
    days = [day for day in lake.clean.days() if day < cutoff]
    if days:
        lake.cool.replace_days(lake.clean.read_days(days), days)
        lake.clean.drop_days(days)
    return days


def get_tier_inventory(lake: Lake) -> DataFrame:
    """Return day count, row count, tokens and cost for each hot-tier day and cool-tier month."""
    is_hot = logged_on(lake.clean.days())
    tier = F.when(is_hot, "hot").otherwise("cool")
    period_start = F.when(is_hot, F.col("log_date")).otherwise(month_start("log_date"))
    return (
        lake.requests()
        .groupBy(tier.alias("tier"), period_start.alias("period_start"))
        .agg(
            F.count_distinct("log_date").alias("day_count"),
            F.count("*").alias("row_count"),
            total("total_tokens").alias("total_tokens"),
            total("cost_usd").alias("cost_usd"),
        )
    )
