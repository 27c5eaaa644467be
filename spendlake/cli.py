"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.jobs import erasure, exports, imports, ingest, merge, rollups, schedule
from spendlake.jobs.dashboard import Dashboard
from spendlake.jobs.sql import run_sql
from spendlake.jobs.tiering import archive_before
from spendlake.jobs.warehouse import Warehouse
from spendlake.operators.filters import resolve_date_range, default_range
from spendlake.plans import named_queries
from spendlake.session import build_session
from spendlake.sources import tables
from spendlake.sources.days import distinct_log_dates, today, yesterday
from spendlake.sources.lake import DayStatus, Lake
from spendlake.sources.raw_archive import RawArchive
from spendlake.sources.versioned_table import VersionedTable
from spendlake.streaming.ingest import append_new_files, rebuild_touched_days

# Exit code for a job that ran to completion but requires manual review.
EXIT_NEEDS_ATTENTION = 3
PREVIEW_ROWS = 50
DASHBOARD_FOLDER = "dashboard"
WAREHOUSE_FOLDER = "warehouse"

Handler = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendlake").setLevel(logging.INFO)
    return options.handler(spark or build_session(options.master), options) or 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load days from the inbox, replacing what the lake holds for them."""
    lake = Lake(spark, options.lake)
    inbox = RawArchive(spark, options.inbox)
    return _get_exit_code(
        ingest.ingest_files(lake, inbox, options.day, strict=options.strict)
    )


def _scheduled(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load what one scheduled fetch brought, and add the run to the run log."""
    schedule.run_scheduled(
        Lake(spark, options.lake),
        RawArchive(spark, options.inbox),
        options.at or datetime.now(UTC),
        options.day,
        past_due=options.past_due,
        http_status=options.http_status or None,
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> int:
    """Finish an interrupted load from the raw copies."""
    return _get_exit_code(
        ingest.resume(Lake(spark, options.lake), strict=options.strict)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the days of a range that the lake lacks, and print those to fetch again."""
    lake = Lake(spark, options.lake)
    load_days = partial(ingest.ingest_files, lake, RawArchive(spark, options.inbox))
    report = ingest.backfill(lake, options.start, options.end, load_days)
    for day in report.missing:
        print(day)
    return EXIT_NEEDS_ATTENTION if report.missing else 0


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge days from the inbox into the clean store by request id."""
    lines_df = RawArchive(spark, options.inbox).read(options.day or [yesterday()])
    merge.upsert(Lake(spark, options.lake), lines_df).groupBy("outcome").count().show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files as they land in the lake's raw folders."""
    lake = Lake(spark, options.lake)
    job = rebuild_touched_days if options.rebuild_days else append_new_files
    job(
        lake, lake.path(f"checkpoints/{job.__name__}"), options.every
    ).awaitTermination()


def _summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the session table, the daily rollup and the daily sketches up to date."""
    rollups.refresh_all(Lake(spark, options.lake), options.day or [yesterday()])


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old days to the cool tier."""
    default_start, _ = default_range(today())
    archive_before(
        Lake(spark, options.lake), options.before or default_start.replace(day=1)
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take over a clean store that is kept in YYYY/MM/DD folders under the old column names."""
    row_counts = imports.import_legacy_store(Lake(spark, options.lake), options.store)
    return 0 if row_counts else EXIT_NEEDS_ATTENTION


def _erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Remove the listed users' requests and lines from the lake."""
    report_df = erasure.erase_users(
        Lake(spark, options.lake), spark.read.parquet(options.users)
    )
    report_df.groupBy("store_name").sum().show()
    return (
        0 if report_df.filter("unchecked_rows > 0").isEmpty() else EXIT_NEEDS_ATTENTION
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add days of the clean store to the star schema, each once."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, lake.path(WAREHOUSE_FOLDER))
    for day in distinct_log_dates(lake.requests_of(options.day or [yesterday()])):
        warehouse.load(int(f"{day:%Y%m%d}"), lake.requests(day, day))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that are no longer read and may be deleted while no job is running."""
    lake = Lake(spark, options.lake)
    versioned_tables = [
        VersionedTable(spark, lake.path(name)) for name in rollups.TABLE_NAMES
    ]
    versioned_tables += Warehouse(
        spark, lake.path(WAREHOUSE_FOLDER)
    ).dimensions.values()
    dashboard = Dashboard(spark, lake.path(DASHBOARD_FOLDER))
    for store in (
        lake.clean,
        lake.cool,
        schedule.run_log(lake),
        *versioned_tables,
        dashboard,
    ):
        for folder in store.unused_folders():
            print(folder)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the dashboard's frames, by default for the last 30 days."""
    lake = Lake(spark, options.lake)
    dashboard = Dashboard(spark, lake.path(DASHBOARD_FOLDER))
    start, end = resolve_date_range(options.start, options.end)
    filters = options.sources, options.models, options.turns
    if not dashboard.refresh(lake.requests(start, end), start, end, *filters):
        return EXIT_NEEDS_ATTENTION
    dashboard.frame("kpi").show(truncate=False, vertical=True)
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the views clean_requests and quarantined_lines."""
    _write_or_show(
        run_sql(Lake(spark, options.lake), options.statement), options.output
    )


def _export_usage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write usage patterns with pseudonyms in place of users and sessions."""
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    records_df = tables.records(spark, options.data_dir)
    exports.export_pseudonymous_usage(records_df, secret, options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on the tables of a data folder."""
    _write_or_show(
        named_queries()[options.name](spark, options.data_dir), options.output
    )


def _get_exit_code(reports: list[ingest.DayReport]) -> int:
    return (
        EXIT_NEEDS_ATTENTION
        if any(report.status == DayStatus.FAILED for report in reports)
        else 0
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared_arguments = {
        "lake": {"help": "the lake's root folder"},
        "inbox": {"help": "fetched JSON Lines files in YYYY/MM/DD folders"},
        "data_dir": {"help": "the folder of the input tables"},
        "--day": {
            **date_kwargs,
            "action": "append",
            "help": "repeatable; by default yesterday in UTC",
        },
        "--strict": {
            "action": "store_true",
            "help": "let one bad line fail its whole day",
        },
        "--output": {
            "help": "a new folder for the whole result, instead of a printed preview"
        },
    }
    parser = argparse.ArgumentParser(prog="spendlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument, **shared_arguments[argument])
        return command

    add_command("ingest", _ingest, "lake", "inbox", "--day", "--strict")

    command = add_command("scheduled", _scheduled, "lake", "inbox")
    command.add_argument(
        "--at", type=datetime.fromisoformat, help="the run's time; by default now"
    )
    command.add_argument(
        "--day", **date_kwargs, help="by default the day before the run"
    )
    command.add_argument("--past-due", action="store_true", help="the timer fired late")
    command.add_argument(
        "--http-status", type=int, default=schedule.HTTP_OK, help="0: timed out"
    )

    add_command("resume", _resume, "lake", "--strict")

    command = add_command("backfill", _backfill, "lake", "inbox")
    command.add_argument("--start", **date_kwargs, required=True)
    command.add_argument(
        "--end", **date_kwargs, default=yesterday(), help="by default yesterday in UTC"
    )

    add_command("upsert", _upsert, "lake", "inbox", "--day")

    command = add_command("stream", _stream, "lake")
    command.add_argument(
        "--rebuild-days", action="store_true", help="also keep stored turns right"
    )
    command.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    add_command("summarize", _summarize, "lake", "--day")

    command = add_command("archive", _archive, "lake")
    command.add_argument(
        "--before", **date_kwargs, help="by default, months that are over 30 days past"
    )

    add_command("import", _import, "lake").add_argument(
        "store", help="the folder that holds the years"
    )

    add_command("erase", _erase, "lake").add_argument(
        "users", help="a Parquet table with `user_name`"
    )

    add_command("warehouse", _warehouse, "lake", "--day")

    add_command("unused", _unused, "lake")

    command = add_command("dashboard", _dashboard, "lake")
    command.add_argument("--start", **date_kwargs, help="without --end, this day alone")
    command.add_argument("--end", **date_kwargs)
    command.add_argument(
        "--sources", nargs="*", default=DEFAULT_SOURCES, help="none means all"
    )
    command.add_argument("--models", nargs="*", default=(), help="by default all")
    command.add_argument(
        "--turns", nargs=2, type=int, metavar="N", help="fewest and most turns"
    )

    add_command("sql", _sql, "lake", "--output").add_argument("statement")

    command = add_command("export-usage", _export_usage, "data_dir")
    command.add_argument("output", help="a new folder")
    command.add_argument(
        "--secret-file", type=Path, required=True, help="keys the pseudonyms"
    )

    command = add_command("query", _query, "data_dir", "--output")
    command.add_argument(
        "name", choices=named_queries(), metavar="name", help="%(choices)s"
    )
    return parser
