"""Deduplicate requests that the log server delivered more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.operators.duplicates import has_request_id
from spendlake.sources.day_table import DayTable
from spendlake.sources.files import Folder, TemporaryFolder
from spendlake.sources.journal import Journal
from spendlake.sources.scratch import staged
from spendlake.streaming import runner

# Deduplication key that identifies a request version; a correction differs in tokens or cost.
VERSION_COLUMNS = ["request_id", "session_id", "start_time", "total_tokens", "cost_usd"]


def deduplicate_deliveries(requests: DataFrame) -> DataFrame:
    """Return the first delivery of each request version, plus all rows without a request ID."""
    # Rows without an ID bypass the state store and its shuffle.
    with_id_df = requests.filter(has_request_id())
    without_id_df = requests.filter(~has_request_id())
    return with_id_df.dropDuplicates(VERSION_COLUMNS).unionByName(without_id_df)


def drop_retries(
    requests: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Apply `deduplicate_deliveries` and append to the Parquet table at `path` exactly once.

    Deduplication state never expires. For a stream that runs for years, see `drop_recent_retries`.
    """
    writer = (
        deduplicate_deliveries(requests)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return runner.start(requests.sparkSession, writer, checkpoint, every)


def drop_recent_retries(
    requests: DataFrame,
    table: DayTable,
    checkpoint: str,
    memory_days: int,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to `table` exactly once, deduplicating within a retention window.

    A version stays in state through `memory_days` after its latest delivery, measured against the
    maximum `log_date` seen. A late row is kept unless its version is in state. Spark's built-in
    watermarking would discard such a row unchecked, so state is stored as a table in the checkpoint.
    """
    spark = requests.sparkSession
    state_dir = Folder(spark, checkpoint) / "memory"
    journal = Journal(state_dir)
    snapshot_dirs: list[TemporaryFolder] = []

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = journal.read()
        if state.get("batch_id") == batch_id:
            return
        seen_df = batch_df.select(*VERSION_COLUMNS, "log_date").limit(0)
        if state:
            seen_df = spark.read.schema(seen_df.schema).parquet(state["versions"])
        max_day_expr = F.greatest(
            F.max(F.unix_date("log_date")), F.lit(state.get("clock"))
        )
        (max_day,) = batch_df.agg(max_day_expr).first()

        with staged(
            _flag_deliveries(batch_df.filter(has_request_id()), seen_df, memory_days)
        ) as flagged_df:
            deduplicated_df = flagged_df.filter("passes").select(*batch_df.columns)
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            table.append_batch(
                deduplicated_df.union(batch_df.filter(~has_request_id())),
                stream_id,
                batch_id,
            )
            is_recent = F.unix_date("log_date") + memory_days >= F.lit(max_day)
            unexpired_df = flagged_df.filter(F.col("is_latest") & is_recent).select(
                *seen_df.columns
            )
            snapshot_dirs.append(TemporaryFolder(state_dir, "versions"))
            unexpired_df.write.parquet(
                snapshot_path := (snapshot_dirs[-1] / "rows").qualified()
            )
        journal.update(
            {"batch_id": batch_id, "clock": max_day, "versions": snapshot_path}
        )
        while len(snapshot_dirs) > 1:
            snapshot_dirs.pop(0).remove()

    return runner.start(
        spark, requests.writeStream.foreachBatch(deduplicate_batch), checkpoint, every
    )


def _flag_deliveries(
    deliveries_df: DataFrame, seen_df: DataFrame, memory_days: int
) -> DataFrame:
    """Return one row per version and day, with `passes` (not a duplicate) and `is_latest` flags."""
    key_columns = [*VERSION_COLUMNS, "log_date"]
    value_columns = [name for name in deliveries_df.columns if name not in key_columns]
    combined_df = deliveries_df.withColumn("known", F.lit(False)).unionByName(
        seen_df.withColumn("known", F.lit(True)), allowMissingColumns=True
    )
    daily_df = combined_df.groupBy(*key_columns).agg(
        F.max(F.struct("known", *value_columns)).alias("row")
    )

    version_window = Window.partitionBy(*VERSION_COLUMNS).orderBy(F.desc("log_date"))
    gap_days = F.datediff("log_date", F.lead("log_date").over(version_window))
    is_duplicate = F.bool_or("known").over(version_window) | (
        gap_days <= memory_days
    ).eqNullSafe(True)
    flags = {
        "passes": ~is_duplicate,
        "is_latest": F.row_number().over(version_window) == 1,
    }
    return daily_df.select(*key_columns, "row.*").withColumns(flags)
