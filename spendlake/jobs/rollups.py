"""Aggregate tables that are updated incrementally from newly loaded days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.operators import sketches
from spendlake.session import run_concurrently
from spendlake.sources.days import logged_on
from spendlake.sources.lake import Lake
from spendlake.sources.versioned_table import VersionedTable

SESSIONS = "sessions"
ROLLUP = "daily_rollup"
UNIQUES = "daily_uniques"
TABLE_NAMES = (SESSIONS, ROLLUP, UNIQUES)


class ChangedDayError(ValueError):
    """Raised when a day already applied to the session table is reapplied with different data."""


class SessionTable:
    """One row per session with its turns, cost, tokens and timestamps across all applied days."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def apply(self, requests: DataFrame, days: Iterable[date] = ()) -> list[date]:
        """Merge full days of requests, skipping those already applied, and return the new days.

        Only sessions with requests on the new days are upserted. An applied day cannot be rolled
        back, so a changed day raises `ChangedDayError` and requires a `rebuild`. Pass `days` to
        also detect applied days that no longer have any requests.
        """
        applied = self.table.notes().get("applied_days", {})
        incoming = _compute_daily_checksums(requests)
        overlapping_days = applied.keys() & {
            *incoming,
            *(day.isoformat() for day in days),
        }
        changed_days = sorted(
            day for day in overlapping_days if incoming.get(day) != applied[day]
        )
        if changed_days:
            raise ChangedDayError(
                f"applied before with other requests: {', '.join(changed_days)}"
            )
        new_days = sorted(map(date.fromisoformat, incoming.keys() - applied))
        if self.table.exists() and not new_days:
            return []

        updates_df = _aggregate_sessions(
            requests.filter(logged_on(new_days)).select(*_request_to_session_columns())
        )
        if self.table.exists():
            existing_df = self.read().join(updates_df, "session_id", "left_semi")
            updates_df = _aggregate_sessions(existing_df.unionByName(updates_df))
        self.table.upsert(updates_df, ["session_id"], applied_days=applied | incoming)
        return new_days

    def rebuild(self, requests: DataFrame) -> None:
        """Overwrite the table with sessions recomputed from `requests`."""
        sessions_df = _aggregate_sessions(
            requests.select(*_request_to_session_columns())
        )
        self.table.replace(sessions_df, applied_days=_compute_daily_checksums(requests))

    def applied_days(self) -> list[date]:
        """Return the days applied to the table, in ascending order."""
        return sorted(
            map(date.fromisoformat, self.table.notes().get("applied_days", {}))
        )

    def read(self) -> DataFrame:
        """Read the session table."""
        return self.table.read()


def _request_to_session_columns() -> list[Column]:
    """Return the columns that project a single request onto the session schema."""
    return [
        F.col("session_id"),
        F.lit(1).alias("turns"),
        F.col("cost_usd"),
        F.col("total_tokens"),
        F.col("start_time").alias("first_start"),
        F.col("end_time").alias("last_end"),
        F.col("log_date").alias("last_log_date"),
    ]


def _compute_daily_checksums(requests: DataFrame) -> dict[str, int]:
    checksums_df = requests.groupBy("log_date").agg(
        F.sum(F.hash(*_request_to_session_columns()))
    )
    return {day.isoformat(): checksum for day, checksum in checksums_df.collect()}


def _aggregate_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    return partial_sessions_df.groupBy("session_id").agg(
        *(total(name).alias(name) for name in ("turns", "cost_usd", "total_tokens")),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.max("last_log_date").alias("last_log_date"),
    )


class DailyRollup:
    """Request, token and cost totals by request date, source and model.

    Stored rows are also keyed by the source file's `log_date`. A replaced file's contribution,
    including late-arriving rows, can thus be removed without rescanning or subtracting doubles.
    """

    _KEYS = ("request_date", "source_app", "model")
    _AMOUNTS = ("requests", "total_tokens", "cost_usd")

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def refresh(self, requests: DataFrame, days: Iterable[date]) -> None:
        """Recompute the totals for `days` from `requests`, clearing days with no requests."""
        dated_df = requests.filter(F.col("request_date").isNotNull()).withColumn(
            "requests", F.lit(1)
        )
        _replace_days(self.table, self._sum_by(dated_df, "log_date", *self._KEYS), days)

    def read(self) -> DataFrame:
        """Return the totals aggregated across all source files."""
        return self._sum_by(self.table.read(), *self._KEYS)

    def _sum_by(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(total(name).alias(name) for name in self._AMOUNTS)
        )


class DailyUniques:
    """Bounded-size HyperLogLog sketches of sessions and users for each day and source."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def refresh(self, requests: DataFrame, days: Iterable[date]) -> None:
        """Rebuild the sketches for `days` from `requests`."""
        _replace_days(
            self.table, sketches.build_hll_sketches(requests, "log_date"), days
        )

    def answer(self, views_df: DataFrame) -> DataFrame:
        """Return the request count and approximate distinct sessions and users for each view."""
        return sketches.estimate_view_uniques(views_df, self.table.read())


def refresh_all(lake: Lake, days: list[date]) -> None:
    """Refresh all three of the lake's aggregate tables for `days`."""
    requests = lake.requests_of(days)
    session_table = SessionTable(lake.spark, lake.path(SESSIONS))

    def refresh_sessions() -> None:
        try:
            session_table.apply(requests, days)
        except ChangedDayError:
            session_table.rebuild(
                lake.requests_of([*session_table.applied_days(), *days])
            )

    run_concurrently(
        lake.spark,
        [
            refresh_sessions,
            lambda: DailyRollup(lake.spark, lake.path(ROLLUP)).refresh(requests, days),
            lambda: DailyUniques(lake.spark, lake.path(UNIQUES)).refresh(
                requests, days
            ),
        ],
    )


def _replace_days(
    table: VersionedTable, summary_df: DataFrame, days: Iterable[date]
) -> None:
    replace_condition = logged_on(days)
    result_df = summary_df.filter(replace_condition)
    if table.exists():
        result_df = table.read().filter(~replace_condition).unionByName(result_df)
    table.replace(result_df)
