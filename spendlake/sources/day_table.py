"""Parquet tables with one `log_date=YYYY-MM-DD` partition per day."""

from collections.abc import Iterable, Mapping
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.sources.days import logged_on, rows_per_day
from spendlake.sources.files import Folder, TemporaryFolder
from spendlake.sources.journal import Journal
from spendlake.sources.tables import STRICT_READ_OPTIONS, empty_table

_PARTITION_PREFIX = "log_date="
# In writes of up to this many rows, a single task can handle any one date partition.
_SMALL_WRITE_ROWS = 500_000
# File budget for skipping the shuffle in a large overwrite: a per-day quota plus one per N rows.
_FILES_PER_DAY, _ROWS_PER_FILE = 4, 250_000


class IncompletePartitionError(RuntimeError):
    """Raised when a partition's old files were removed and its new files may be incomplete."""


def _is_clustered_by_day(df: DataFrame, row_count: int) -> bool:
    """Return whether writing without a shuffle would stay within the file budget."""
    output_files_df = df.select("log_date", F.spark_partition_id()).distinct()
    counts = rows_per_day(output_files_df)
    return (
        sum(counts.values())
        <= _FILES_PER_DAY * len(counts) + row_count // _ROWS_PER_FILE
    )


class DayTable:
    """A date-partitioned table that supports date range reads and whole-partition overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._journal = Journal(self.folder / "_journal")

    def days(self) -> list[date]:
        """Return the sorted dates of visible partitions, including those overwritten as empty."""
        return sorted(
            (self._day_folders() | self._swapping().keys()) - self._hidden_days()
        )

    def read(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read rows with a `log_date` between `start` and `end`, inclusive."""
        return self._scan([day for day in self.days() if start <= day <= end])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days`, skipping any that are not in the table."""
        return self._scan(sorted(set(days) & set(self.days())))

    def replace_days(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Overwrite the partitions for `days` with `df`. Defaults to the dates present in `df`.

        Pass `days` as a mapping of date to row count to skip counting. Other partitions are
        untouched. Spark stages the files and commits each partition once the write succeeds.
        Object stores commit file by file, so a new partition is hidden until it is complete, and
        reads of an existing one fail from its first file change until the overwrite finishes.
        """
        if days is not None:
            days = days if isinstance(days, Mapping) else set(days)
            df = df.filter(logged_on(sorted(days)))
        counts = days if isinstance(days, Mapping) else rows_per_day(df)
        days = set(counts if days is None else days)
        if not days:
            return
        existing = days & self._day_folders()
        hidden = self._hidden_days()
        pending = self._swapping()

        old_digests = {day: self._files_digest(day) for day in existing}
        self._record(hidden | (days - existing), old_digests | pending)
        self._overwrite(
            df, sum(counts.values()), [day for day in existing if not counts.get(day)]
        )
        self._record(
            hidden - days, {day: pending[day] for day in pending.keys() - days}
        )

    def append(self, df: DataFrame) -> None:
        """Append rows for a one-time import. Not idempotent: rerunning duplicates the rows."""
        self._writer(df).parquet(self.folder.path, mode="append")

    def append_batch(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a streaming micro-batch exactly once, even if it is replayed.

        The batch is staged and recorded in the journal first. A replay only moves the files that
        are still staged.
        """
        last_batch = self._journal.read().get(stream_id)
        if last_batch and last_batch["batch_id"] >= batch_id:
            self._move_in(last_batch["staged"])
            return
        staging = TemporaryFolder(self.folder, "_batch")
        self._writer(df, df.count()).parquet((staging / "rows").path)
        staged_path = (staging / "rows").path.removeprefix(f"{self.folder.path}/")
        self._journal.update({stream_id: {"batch_id": batch_id, "staged": staged_path}})
        self._move_in(staged_path)
        staging.remove()

    def drop_days(self, days: Iterable[date]) -> None:
        """Drop the partitions for `days`. As with an external table, the files stay in place."""
        self._record(self._hidden_days() | set(days), self._swapping())

    def unused_folders(self) -> list[str]:
        """List dropped or uncommitted partition paths, safe to delete while no job is running."""
        return [
            self._day_path(day)
            for day in sorted(self._day_folders() & self._hidden_days())
        ]

    def _overwrite(
        self, df: DataFrame, row_count: int, days_to_truncate: list[date]
    ) -> None:
        if row_count:
            skip_shuffle = row_count > _SMALL_WRITE_ROWS and _is_clustered_by_day(
                df, row_count
            )
            writer = self._writer(df, row_count, skip_shuffle).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)
        for day in days_to_truncate:
            # Dynamic overwrite skips partitions with no new rows, which would leave stale data.
            empty_df = empty_table(self.spark, self.schema).drop("log_date")
            empty_df.write.parquet(self._day_path(day), mode="overwrite")

    def _scan(self, days: list[date]) -> DataFrame:
        for day, digest in self._swapping().items():
            if day in days and digest != self._files_digest(day):
                raise IncompletePartitionError(
                    f"{self._day_path(day)} is being replaced; if that job died, run it again"
                )
        # Explicit partition paths avoid listing the whole table. An explicit schema avoids merging
        # Parquet footers, and columns missing from older files are read as null.
        if not days:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        reader = reader.options(basePath=self.folder.path, **STRICT_READ_OPTIONS)
        return reader.parquet(*map(self._day_path, days)).select(*self.schema.names)

    def _writer(
        self, df: DataFrame, row_count: int | None = None, skip_shuffle: bool = False
    ) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks, but it
        # would coalesce a small write into a single task, where opening the files dominates.
        df = df.select(*(name for name in self.schema.names if name in df.columns))
        if skip_shuffle:
            clustered_df = df
        elif row_count is not None and row_count <= _SMALL_WRITE_ROWS:
            clustered_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, "log_date"
            )
        else:
            clustered_df = df.hint("rebalance", "log_date")
        return clustered_df.write.partitionBy("log_date")

    def _move_in(self, staged_path: str) -> None:
        for name in (self.folder / staged_path).glob(f"{_PARTITION_PREFIX}*/part-*"):
            (self.folder / staged_path / name).move_to(self.folder / name)

    def _day_path(self, day: date) -> str:
        return (self.folder / f"{_PARTITION_PREFIX}{day.isoformat()}").path

    def _day_folders(self) -> set[date]:
        names = self.folder.glob(f"{_PARTITION_PREFIX}????-??-??")
        return {
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names
        }

    def _hidden_days(self) -> set[date]:
        return set(map(date.fromisoformat, self._journal.read().get("hidden", [])))

    def _swapping(self) -> dict[date, str]:
        """Map each date with a pending overwrite to the digest of its previous file listing."""
        entries = self._journal.read().get("swapping", {})
        return {date.fromisoformat(day): digest for day, digest in entries.items()}

    def _files_digest(self, day: date) -> str:
        names = self.folder.glob(f"{_PARTITION_PREFIX}{day.isoformat()}/*")
        return sha256("\n".join(names).encode()).hexdigest()

    def _record(self, hidden: set[date], pending: dict[date, str]) -> None:
        self._journal.update(
            {
                "hidden": sorted(day.isoformat() for day in hidden),
                "swapping": {
                    day.isoformat(): digest for day, digest in pending.items()
                },
            }
        )
