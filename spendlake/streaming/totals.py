"""Streaming aggregations that publish running totals after every micro-batch.

Totals are stored in the stream's checkpointed state, and each batch publishes cumulative values
rather than deltas, so a batch retried after a crash is not double-counted. There is no watermark:
a row updates its day, session or month regardless of how late it arrives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions import labels
from spendlake.functions.measures import spend_or_zero, total
from spendlake.functions.times import month_start
from spendlake.operators import overview
from spendlake.sources.scratch import staged
from spendlake.sources.versioned_table import VersionedTable
from spendlake.streaming import runner


def track_daily_cost(
    requests: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the request count and total cost for each request date."""
    daily_totals_df = overview.daily_totals(requests)
    return _upsert_changes(daily_totals_df, ["request_date"], table, checkpoint, every)


def track_sessions(
    records: DataFrame, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each session's turns, cost, tokens, start times and latest model from raw records."""
    last_model = F.max_by("model", F.struct("start_time", "record_id"))
    sessions_df = records.groupBy(
        labels.or_empty("session_id").alias("session_id")
    ).agg(
        F.count("*").alias("turns"),
        F.sum(spend_or_zero("spend")).alias("cost_usd"),
        total("total_tokens").alias("total_tokens"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        labels.model_name(labels.or_unknown(last_model)).alias("last_model"),
    )
    return _upsert_changes(sessions_df, ["session_id"], table, checkpoint, every)


def track_top_users(
    requests: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    count: int = overview.TOP_USERS,
) -> StreamingQuery:
    """Maintain the top `count` users by spend for each month.

    Totals for all users are stored in a separate table under `table`'s directory. Each batch
    upserts the changed totals and re-ranks only the affected months.
    """
    user_totals_table = VersionedTable(table.spark, (table.folder / "user_totals").path)
    dated_df = requests.filter(F.col("request_date").isNotNull())
    monthly_spend_df = overview.user_totals(
        dated_df, month_start("request_date").alias("month_start")
    )

    def rank_top_users(totals_df: DataFrame) -> DataFrame:
        # Spark limits each task's rows to the top `count` per month before the shuffle.
        rank_window = Window.partitionBy("month_start").orderBy(
            *overview.spend_sort_order()
        )
        ranked_df = totals_df.withColumn("position", F.row_number().over(rank_window))
        top_users_df = ranked_df.filter(F.col("position") <= count)
        return top_users_df.withColumn("position", F.col("position").cast("bigint"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            months = [
                month
                for (month,) in staged_df.select("month_start").distinct().collect()
            ]
            if not months:
                return
            sorted_df = staged_df.sortWithinPartitions("month_start")
            user_totals_table.upsert(
                sorted_df, ["month_start", "user_name"], batch_id=batch_id
            )
        affected_df = user_totals_table.read().filter(F.col("month_start").isin(months))
        # Users are never removed from a month, so the upsert overwrites every existing position.
        table.upsert(
            rank_top_users(affected_df), ["month_start", "position"], batch_id=batch_id
        )

    table.create_if_missing(rank_top_users(monthly_spend_df).schema)
    writer = monthly_spend_df.writeStream.outputMode("update").foreachBatch(
        upsert_batch
    )
    return runner.start(requests.sparkSession, writer, checkpoint, every)


def _upsert_changes(
    totals_df: DataFrame,
    key_columns: list[str],
    table: VersionedTable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, key_columns, batch_id=batch_id)

    table.create_if_missing(totals_df.schema)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return runner.start(totals_df.sparkSession, writer, checkpoint, every)
