"""Cool tier storage: older data compacted into one `log_month=YYYY-MM-01` partition per month."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.times import month_start
from spendlake.sources.days import logged_on, rows_per_day
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.sources.tables import STRICT_READ_OPTIONS, empty_table


class IncompleteCopyError(RuntimeError):
    """Raised when rewritten months fail row count validation. The table is left unchanged."""


class MonthTable:
    """A table that is read and replaced by day like a `DayTable`, but has far fewer files.

    It may hold the only copy of a day, so updates are copy-on-write: a month is rewritten to a new
    `version=` directory, and the journal tracks which version holds each day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._journal = Journal(self.folder / "_journal")

    def days(self) -> list[date]:
        """Return the stored dates in ascending order."""
        return sorted(self._folder_of_day())

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for `days`, scanning only the matching month partitions."""
        day_paths = self._folder_of_day()
        return self._scan({day: day_paths[day] for day in day_paths.keys() & days})

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Replace `days` with `df`, rewriting the affected months and preserving their other days.

        The new version is committed only after reading it back and validating per-day row counts.
        """
        days, day_paths, version = set(days), self._folder_of_day(), uuid.uuid4().hex
        months = {day.replace(day=1) for day in days}
        retained_paths = {
            day: name for day, name in day_paths.items() if day not in days
        }
        retained_df = self.read_days(
            day for day in retained_paths if day.replace(day=1) in months
        )
        merged_df = df.unionByName(retained_df)

        expected = rows_per_day(merged_df)
        self._write(merged_df, version)
        new_paths = {
            day: f"log_month={day.replace(day=1)}/version={version}" for day in expected
        }
        actual = rows_per_day(self._scan(new_paths))
        if mismatched := sorted(
            str(day) for day in expected if actual.get(day) != expected[day]
        ):
            raise IncompleteCopyError(f"row counts differ for {', '.join(mismatched)}")
        self._record(retained_paths | new_paths)

    def drop_days(self, days: Iterable[date]) -> None:
        """Logically delete `days`. Their rows are omitted when the month is next rewritten."""
        day_paths = self._folder_of_day()
        if dropped_days := day_paths.keys() & days:
            self._record(
                {
                    day: name
                    for day, name in day_paths.items()
                    if day not in dropped_days
                }
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced version directories, safe to delete while no job is running."""
        active_paths = set(self._folder_of_day().values())
        names = self.folder.glob("log_month=*/version=*")
        return [(self.folder / name).path for name in names if name not in active_paths]

    def _scan(self, day_paths: dict[date, str]) -> DataFrame:
        if not day_paths:
            return empty_table(self.spark, self.schema)
        paths = sorted({(self.folder / name).path for name in day_paths.values()})
        reader = self.spark.read.schema(self.schema).options(**STRICT_READ_OPTIONS)
        return reader.parquet(*paths).filter(logged_on(sorted(day_paths)))

    def _write(self, df: DataFrame, version: str) -> None:
        month_df = df.withColumn("log_month", month_start("log_date"))
        writer = (
            month_df.hint("rebalance", "log_month")
            .withColumn("version", F.lit(version))
            .write
        )
        writer.partitionBy("log_month", "version").parquet(
            self.folder.path, mode="append"
        )

    def _folder_of_day(self) -> dict[date, str]:
        entries = self._journal.read().get("days", {})
        return {date.fromisoformat(day): name for day, name in entries.items()}

    def _record(self, day_paths: dict[date, str]) -> None:
        self._journal.update(
            {"days": {day.isoformat(): name for day, name in day_paths.items()}}
        )
