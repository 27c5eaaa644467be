"""Streaming ingestion of log files from a lake's raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlake import schema
from spendlake.operators import cleaning
from spendlake.operators.sessions import with_turns
from spendlake.session import run_concurrently
from spendlake.sources.day_table import DayTable
from spendlake.sources.days import distinct_log_dates
from spendlake.sources.lake import Lake
from spendlake.streaming import runner


def append_new_files(
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new file's valid requests and quarantined lines to the lake exactly once.

    A quarantined line's `line_id` is its line number within its source file.
    """

    def append_batch(new_files_df: DataFrame, batch_id: int) -> None:
        stream_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        lines_df = lake.raw.read_files([row.path for row in new_files_df.collect()])
        with cleaning.stage_validated_lines(lines_df) as validated_df:
            valid_df = cleaning.valid_records(validated_df)
            invalid_df = cleaning.bad_lines(validated_df)
            if lake.cool.days():
                lake.warm(distinct_log_dates(valid_df))
            run_concurrently(
                lake.spark,
                [
                    lambda: lake.clean.append_batch(valid_df, stream_id, batch_id),
                    lambda: lake.quarantine.append_batch(
                        invalid_df, stream_id, batch_id
                    ),
                ],
            )

    writer = lake.raw.stream_arrivals(files_per_batch).writeStream.foreachBatch(
        append_batch
    )
    return runner.start(lake.spark, writer, checkpoint, every)


def clean_with_turns(lake: Lake) -> DayTable:
    """Return the lake's clean table, including the `turns` column from `rebuild_touched_days`."""
    return DayTable(lake.spark, lake.clean.folder.path, schema.REQUESTS_WITH_TURNS)


def rebuild_touched_days(
    lake: Lake, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Rebuild a day's partition from all of its raw files whenever a new file arrives for it.

    Appending would leave the turn counts on the day's existing rows too low. The stream is only
    used to detect which days changed, and rebuilding a day is idempotent.
    """

    def rebuild_partitions(new_files_df: DataFrame, _batch_id: int) -> None:
        days = distinct_log_dates(new_files_df)
        with cleaning.stage_validated_lines(lake.raw.read(days)) as validated_df:
            with_turns_df = with_turns(
                cleaning.valid_records(validated_df), per_day=True
            )
            run_concurrently(
                lake.spark,
                [
                    lambda: clean_with_turns(lake).replace_days(with_turns_df, days),
                    lambda: lake.quarantine.replace_days(
                        cleaning.bad_lines(validated_df), days
                    ),
                ],
            )
        lake.cool.drop_days(days)

    writer = lake.raw.stream_arrivals().writeStream.foreachBatch(rebuild_partitions)
    return runner.start(lake.spark, writer, checkpoint, every)
