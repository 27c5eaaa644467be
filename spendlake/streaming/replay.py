"""Replay a stored table through a streaming job in multiple deliveries.

A replay backfills a new stream with historical data. Every row is delivered once and unchanged,
and the job is stopped and restarted from its checkpoint between deliveries.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.sources.days import distinct_log_dates
from spendlake.sources.files import Folder, TemporaryFolder
from spendlake.sources.raw_archive import RawArchive, day_partition_path
from spendlake.sources.scratch import scratch_path

NUM_DELIVERIES = 3


def replay_rows(
    df: DataFrame,
    key_column: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Stream all rows through a job. Rows with the same `key_column` value arrive together."""
    _replay(
        df,
        F.pmod(F.xxhash64(key_column), F.lit(num_deliveries)),
        start_job,
        num_deliveries,
    )


def replay_days(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Stream all rows through a job in ascending `log_date` order."""
    days = distinct_log_dates(df)
    boundaries = [
        days[len(days) * index // num_deliveries]
        for index in range(1, num_deliveries)
        if days
    ]
    delivery_index = sum(
        ((F.col("log_date") >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    _replay(df, delivery_index, start_job, num_deliveries)


def _replay(
    df: DataFrame,
    delivery_index: Column,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int,
) -> None:
    spark = df.sparkSession
    replay_dir = Folder(spark, scratch_path(spark, "replay"))
    pending_dir = replay_dir / "waiting"
    df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        pending_dir.path
    )

    for index in range(num_deliveries):
        delivery_dir = pending_dir / f"delivery={index}"
        delivery_dir.create()
        delivery_dir.move_to(replay_dir / f"landed/{index}")
        stream_df = spark.readStream.schema(df.schema).parquet(
            (replay_dir / "landed/*").path
        )
        start_job(stream_df).awaitTermination()


def replay_lines(
    lines_df: DataFrame, archive: RawArchive, start_job: Callable[[], StreamingQuery]
) -> None:
    """Write each day's lines to the archive in two halves, running the job after each half."""
    midpoint = F.min("line_id") + F.floor((F.max("line_id") - F.min("line_id")) / 2)
    # Small enough to broadcast: one row per calendar day.
    midpoints_df = F.broadcast(
        lines_df.groupBy("log_date").agg(midpoint.alias("middle"))
    )
    split_df = lines_df.join(midpoints_df, "log_date").select(
        "line_text",
        "log_date",
        (F.col("line_id") > F.col("middle")).cast("int").alias("half"),
    )
    with TemporaryFolder(archive.folder, "replay") as staging_dir:
        pending_dir = staging_dir / "lines"
        rebalanced_df = split_df.hint("rebalance", "half", "log_date")
        rebalanced_df.write.partitionBy("half", "log_date").text(pending_dir.path)
        for half in (0, 1):
            for relative_path in pending_dir.glob(f"half={half}/*/part-*"):
                _, day_partition, file_name = relative_path.split("/")
                day = date.fromisoformat(day_partition.removeprefix("log_date="))
                (pending_dir / relative_path).move_to(
                    archive.folder / day_partition_path(day) / f"{half}-{file_name}"
                )
            start_job().awaitTermination()
