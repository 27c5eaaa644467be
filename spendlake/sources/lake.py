"""Data lake layout for the daily load, with per-day load status tracking."""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from spendlake import schema
from spendlake.sources.day_table import DayTable
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.sources.month_table import MonthTable
from spendlake.sources.raw_archive import DAY_GLOB, RawArchive
from spendlake.sources.scratch import scratch_path

log = logging.getLogger(__name__)


class DayStatus(StrEnum):
    """The load status of a single day."""

    ARRIVING = "arriving"
    ARCHIVED = "archived"
    LOADED = "loaded"
    FAILED = "failed"


class LoadProgress:
    """Tracks each day's status, with the attempt number and mode of the load that set it."""

    def __init__(self, folder: Folder):
        self._journal = Journal(folder)

    def next_attempt(self) -> int:
        """Return the attempt number for the next load."""
        return 1 + max(
            (entry["attempt"] for entry in self._journal.read().values()), default=0
        )

    def mark(
        self,
        days: Iterable[date],
        status: DayStatus,
        attempt: int,
        strict: bool = False,
    ) -> None:
        """Persist `status` for the given days."""
        entry = {"status": status, "attempt": attempt, "strict": strict}
        self._journal.update({day.isoformat(): entry for day in days})

    def strict_days(self) -> set[date]:
        """Return the days whose latest load ran in strict mode."""
        entries = self._journal.read().items()
        return {
            date.fromisoformat(day) for day, entry in entries if entry.get("strict")
        }

    def attempts(self, *statuses: DayStatus) -> dict[date, int]:
        """Map each day with one of `statuses` to the attempt number that set its status."""
        return {
            date.fromisoformat(day): entry["attempt"]
            for day, entry in self._journal.read().items()
            if entry["status"] in statuses
        }


class Lake:
    """Stores fetched lines in `raw/`, requests in `clean/` and rejected lines in `quarantine/`.

    Old requests move from the hot tier, `clean/`, to `cool/`, where a lifecycle rule can apply a
    cheaper storage class. A reloaded day that exists in both tiers is read from the hot tier.
    With `compress_raw`, lines are archived as gzip files.
    """

    def __init__(self, spark: SparkSession, root: str, *, compress_raw: bool = False):
        self.spark = spark
        self.root = Folder(spark, root)
        self.raw = RawArchive(spark, self.path("raw"), compress=compress_raw)
        self.clean = DayTable(spark, self.path("clean"), schema.REQUESTS)
        self.cool = MonthTable(spark, self.path("cool"), schema.REQUESTS)
        self.quarantine = DayTable(spark, self.path("quarantine"), schema.QUARANTINE)
        self.progress = LoadProgress(self.root / "progress")

    def requests(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read requests logged between `start` and `end`, inclusive, across both tiers."""
        stored_days = {*self.clean.days(), *self.cool.days()}
        if not stored_days and self.clean.folder.glob(DAY_GLOB):
            log.warning(
                "%s is kept in dated folders; import it first.", self.clean.folder.path
            )
        return self.requests_of(day for day in stored_days if start <= day <= end)

    def requests_of(self, days: Iterable[date]) -> DataFrame:
        """Read requests for the given days across both tiers."""
        days = set(days)
        hot_df = self.clean.read_days(days)
        cool_days = self._cool_only(days)
        return (
            hot_df.unionByName(self.cool.read_days(cool_days)) if cool_days else hot_df
        )

    def replace_requests(self, requests_df: DataFrame, days: Collection[date]) -> None:
        """Overwrite `days` in the hot tier with `requests_df` and drop them from the cool tier."""
        self.clean.replace_days(requests_df, days)
        self.cool.drop_days(days)

    def warm(self, days: Iterable[date]) -> None:
        """Move any of `days` stored only in the cool tier back to the hot tier to allow appends."""
        cool_days = self._cool_only(set(days))
        if cool_days:
            self.replace_requests(self.cool.read_days(cool_days), cool_days)

    def path(self, name: str) -> str:
        """Return the path of the named store under the lake root."""
        return (self.root / name).path

    def _cool_only(self, days: set[date]) -> set[date]:
        cool_days = days.intersection(self.cool.days())
        return cool_days.difference(self.clean.days()) if cool_days else cool_days


def create_scratch_lake(
    spark: SparkSession, *seed_dfs: DataFrame, compress_raw: bool = False
) -> Lake:
    """Create an application-scoped lake and append each of `seed_dfs` to its clean table."""
    lake = Lake(spark, scratch_path(spark, "lake"), compress_raw=compress_raw)
    for requests_df in seed_dfs:
        lake.clean.append(requests_df)
    return lake
