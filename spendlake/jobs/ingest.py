"""Daily ingestion: archive raw lines, then publish clean and quarantined rows by day.

Raw data is archived before parsing, and the lake checkpoints each completed step per day. After a
failure, `resume` can therefore complete the load from the archive alone.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spendlake.operators import cleaning
from spendlake.session import run_concurrently
from spendlake.sources.days import day_range, distinct_log_dates, logged_on, yesterday
from spendlake.sources.lake import DayStatus, Lake
from spendlake.sources.raw_archive import RawArchive
from spendlake.sources.scratch import staged

log = logging.getLogger(__name__)

# Large loads commit this many days at a time to limit the work lost in a crash.
DAYS_PER_COMMIT = 31


@dataclass(frozen=True)
class DayReport:
    """Load status and line counts for one day. A failed day has no clean rows."""

    log_date: date
    status: DayStatus
    line_count: int
    blank_lines: int
    bad_lines: int
    clean_rows: int


@dataclass(frozen=True)
class BackfillReport:
    """Days in a range that were already present, were backfilled, or must be fetched again."""

    present: list[date]
    backfilled: list[date]
    missing: list[date]


def ingest_files(
    lake: Lake,
    inbox: RawArchive,
    days: Iterable[date] | None = None,
    *,
    strict: bool = False,
) -> list[DayReport]:
    """Run `ingest` on an inbox's JSON Lines files for `days`, archiving them without a shuffle."""
    requested_days = _days_or_yesterday(days)
    return ingest(
        lake, inbox.read(requested_days), requested_days, strict=strict, in_order=True
    )


def ingest(
    lake: Lake,
    lines: DataFrame,
    days: Iterable[date] | None = None,
    *,
    strict: bool = False,
    in_order: bool = False,
    keep_line_ids: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[DayReport]:
    """Load `lines` for `days` (default: yesterday in UTC), overwriting those days' existing data.

    Days with no lines are left unchanged. With `strict`, a single invalid line excludes its entire
    day from the clean store. The archived files are parsed by default; `keep_line_ids` re-reads
    `lines` instead, so quarantined rows keep their original IDs. For `in_order`, see `archive`.
    """
    requested_days = _days_or_yesterday(days)
    available_days = distinct_log_dates(lines.filter(logged_on(requested_days)))
    for day in sorted(set(requested_days) - set(available_days)):
        log.warning("No lines for %s; skipping it.", day)

    attempt = lake.progress.next_attempt()
    archive(lake, lines, available_days, attempt, in_order, strict)
    reports = []
    for day_batch in batched(available_days, days_per_commit):
        raw_df = (
            lines.filter(logged_on(day_batch))
            if keep_line_ids
            else lake.raw.read(day_batch)
        )
        with cleaning.stage_validated_lines(raw_df) as validated_df:
            reports += publish(lake, validated_df, attempt, strict)
    return reports


def resume(
    lake: Lake, *, strict: bool = False, days_per_commit: int = DAYS_PER_COMMIT
) -> list[DayReport]:
    """Load only the archived days that no previous attempt completed.

    Days started in strict mode resume in strict mode; `strict` enables it for the remaining days.
    """
    for day in lake.progress.attempts(DayStatus.ARRIVING):
        log.warning("The raw copy of %s was never completed; fetch it again.", day)
    skipped_days = lake.progress.attempts(
        DayStatus.ARRIVING, DayStatus.LOADED, DayStatus.FAILED
    )
    pending_days = [day for day in lake.raw.days() if day not in skipped_days]

    attempt = lake.progress.next_attempt()
    strict_days = lake.progress.strict_days()
    reports = []
    for is_strict, days in groupby(
        pending_days, lambda day: strict or day in strict_days
    ):
        for day_batch in batched(days, days_per_commit):
            with cleaning.stage_validated_lines(
                lake.raw.read(day_batch)
            ) as validated_df:
                reports += publish(lake, validated_df, attempt, is_strict)
    return reports


def apply_reruns(lake: Lake, lines: DataFrame) -> list[DayReport]:
    """Overwrite each re-fetched day with the file from its highest `run_id`.

    Each run overwrites the entire day, so earlier runs for that day do not need to be written.
    """
    # Small enough to broadcast: one row per calendar day.
    latest_df = F.broadcast(get_latest_runs(lines))
    return ingest(
        lake, lines.join(latest_df, ["log_date", "run_id"]), distinct_log_dates(lines)
    )


def get_latest_runs(lines: DataFrame) -> DataFrame:
    """Return the highest `run_id` for each `log_date`."""
    return lines.groupBy("log_date").agg(F.max("run_id").alias("run_id"))


def backfill(
    lake: Lake, start: date, end: date, load_fn: Callable[[list[date]], list[DayReport]]
) -> BackfillReport:
    """Backfill days in a range that have no requests via `load_fn`, e.g. a bound `ingest_files`."""
    present_days = distinct_log_dates(lake.requests(start, end))
    missing_days = sorted(set(day_range(start, end)) - set(present_days))
    loaded_days = [
        report.log_date for report in load_fn(missing_days) if report.clean_rows
    ]
    return BackfillReport(
        present_days, loaded_days, sorted(set(missing_days) - set(loaded_days))
    )


def quarantine(lake: Lake, lines: DataFrame) -> None:
    """Validate lines without loading them, and overwrite their days' quarantine partitions."""
    with staged(cleaning.bad_lines(cleaning.validate_lines(lines))) as invalid_df:
        lake.quarantine.replace_days(invalid_df, distinct_log_dates(lines))


def archive(
    lake: Lake,
    lines: DataFrame,
    days: list[date],
    attempt: int,
    in_order: bool = False,
    strict: bool = False,
) -> None:
    """Write the lines for `days` to the raw archive. Every day must have at least one line.

    Lines are sorted by `line_id` first, unless `in_order` marks the partitions as already ordered.
    """
    lake.progress.mark(days, DayStatus.ARRIVING, attempt, strict)
    lake.raw.replace_days(lines, days, in_order=in_order)
    lake.progress.mark(days, DayStatus.ARCHIVED, attempt, strict)


def publish(
    lake: Lake, df: DataFrame, attempt: int, strict: bool = False
) -> list[DayReport]:
    """Overwrite the clean and quarantined rows for each day in the staged, validated lines."""
    daily_counts = sorted(cleaning.line_counts(df, "log_date").collect())
    reports = [_build_day_report(row, strict) for row in daily_counts]
    loaded_counts = {
        r.log_date: r.clean_rows for r in reports if r.status == DayStatus.LOADED
    }
    failed_days = [r.log_date for r in reports if r.status == DayStatus.FAILED]
    bad_line_counts = {r.log_date: r.bad_lines for r in reports}

    run_concurrently(
        lake.spark,
        [
            lambda: lake.replace_requests(cleaning.valid_records(df), loaded_counts),
            lambda: lake.quarantine.replace_days(
                cleaning.bad_lines(df), bad_line_counts
            ),
        ],
    )
    lake.progress.mark(loaded_counts, DayStatus.LOADED, attempt, strict)
    lake.progress.mark(failed_days, DayStatus.FAILED, attempt, strict)
    for report in reports:
        log.log(
            logging.ERROR if report.status == DayStatus.FAILED else logging.INFO,
            "%(log_date)s %(status)s: %(clean_rows)d clean rows, %(bad_lines)d bad lines.",
            vars(report),
        )
    return reports


def _build_day_report(counts: Row, strict: bool) -> DayReport:
    report = DayReport(status=DayStatus.LOADED, **counts.asDict())
    if strict and report.bad_lines:
        return replace(report, status=DayStatus.FAILED, clean_rows=0)
    return report


def _days_or_yesterday(days: Iterable[date] | None) -> list[date]:
    return [yesterday()] if days is None else sorted(days)
