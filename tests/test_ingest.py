"""The daily load and its scheduled entry point. Broken lines are made up for the tests."""

import gzip
import zlib
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest

from spendlake.jobs import ingest, schedule
from spendlake.sources.day_table import DayTable, IncompletePartitionError
from spendlake.sources.days import today, yesterday
from spendlake.sources.lake import DayStatus, Lake
from spendlake.sources.raw_archive import RawArchive
from tests.comparing import data_files, collect_sorted_tuples, values
from tests.rows import DAY, day, line, lines
from tests.settings import setting


def good(name):
    return line(request_id=name)


def get_stored_request_ids(lake):
    return values(lake.requests(), "request_id")


def test_ingest_defaults_to_yesterday_and_reports_line_counts(spark, lake):
    raw_df = lines(
        spark, {yesterday(): [good("a"), good("a"), "", "oops"], today(): [good("b")]}
    )
    reports = ingest.ingest(lake, raw_df)
    assert reports == [ingest.DayReport(yesterday(), DayStatus.LOADED, 4, 1, 1, 2)]
    assert get_stored_request_ids(lake) == ["a", "a"]
    assert collect_sorted_tuples(lake.quarantine.read(), "line_text", "reasons") == [
        ("oops", "json")
    ]


def test_ingest_skips_empty_day_without_writing(spark, lake, caplog):
    assert ingest.ingest(lake, lines(spark, {day(1): [good("a")]}), [DAY]) == []
    assert not lake.root.exists()
    assert f"No lines for {DAY}" in caplog.text


def test_file_with_multiple_input_splits_is_archived_byte_for_byte(
    spark, lake, tmp_path
):
    content = "".join(f"{good(str(index))}\n" for index in range(300))
    input_file = tmp_path / "inbox/2025/03/10/log.jsonl"
    input_file.parent.mkdir(parents=True)
    input_file.write_text(content)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        ingest.ingest_files(lake, RawArchive(spark, str(tmp_path / "inbox")), [DAY])
    part_files = sorted(Path(lake.path("raw/2025/03/10")).glob("part-*"))
    assert len(part_files) > 10
    assert "".join(part_file.read_text() for part_file in part_files) == content
    assert len(get_stored_request_ids(lake)) == 300


def test_rerun_overwrites_raw_clean_and_quarantine_partitions(spark, lake):
    initial_df = lines(
        spark, {day(0): [good("a"), "oops"], day(1): [good("b")], day(2): [good("c")]}
    )
    for _ in range(2):
        ingest.ingest(lake, initial_df, [day(0), day(1), day(2)])
        assert get_stored_request_ids(lake) == ["a", "b", "c"]
    unaffected_files = {
        name for name in data_files(lake.root) if "03-12" in name or "03/12" in name
    }

    ingest.apply_reruns(
        lake, lines(spark, {day(0): [good("a2")], day(1): [" "]}, run_id=2)
    )
    assert get_stored_request_ids(lake) == ["a2", "c"]
    assert values(lake.raw.read(), "line_text") == [" ", good("a2"), good("c")]
    assert lake.quarantine.read().isEmpty()
    assert len(unaffected_files) == 2 and unaffected_files <= data_files(lake.root)


def test_strict_failure_keeps_raw_archive_and_existing_clean_rows(spark, lake, caplog):
    ingest.ingest(lake, lines(spark, {DAY: [good("old")]}), [DAY])
    raw_df = lines(spark, {day(0): [good("new"), "oops"], day(1): [good("other")]})
    reports = ingest.ingest(lake, raw_df, [day(0), day(1)], strict=True)
    assert [report.status for report in reports] == [DayStatus.FAILED, DayStatus.LOADED]
    assert get_stored_request_ids(lake) == ["old", "other"]
    assert lake.raw.read([DAY]).count() == 2
    assert f"{DAY} failed" in caplog.text


def test_resume_completes_crashed_load_without_rewriting_committed_partitions(
    spark, lake, monkeypatch
):
    days = [day(0), day(1), day(2)]
    original_replace_days = DayTable.replace_days

    def crash_on_second_day(table, df, batch_days):
        if day(1) in batch_days:
            raise ConnectionError
        original_replace_days(table, df, batch_days)

    raw_df = lines(spark, {log_date: [good(str(log_date))] for log_date in days})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DayTable, "replace_days", crash_on_second_day)
        ingest.ingest(lake, raw_df, days, days_per_commit=1)
    assert lake.clean.days() == [day(0)]
    committed_files = data_files(lake.clean.folder)

    reopened_lake = Lake(spark, lake.root.path)
    assert [report.log_date for report in ingest.resume(reopened_lake)] == days[1:]
    assert get_stored_request_ids(reopened_lake) == [str(log_date) for log_date in days]
    assert reopened_lake.progress.attempts(DayStatus.LOADED) == dict(
        zip(days, [1, 2, 2])
    )
    assert committed_files <= data_files(lake.clean.folder)
    assert ingest.resume(reopened_lake) == []


def test_resume_preserves_strict_mode_per_day(spark, lake, monkeypatch):
    def crash(*_args):
        raise ConnectionError

    raw_df = lines(
        spark, {day(0): [good("strict"), "oops"], day(1): [good("lenient"), "oops"]}
    )
    for log_date in (day(0), day(1)):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(ingest, "publish", crash)
            ingest.ingest(lake, raw_df, [log_date], strict=log_date == day(0))
    reports = ingest.resume(Lake(spark, lake.root.path))
    assert [report.status for report in reports] == [DayStatus.FAILED, DayStatus.LOADED]
    assert get_stored_request_ids(lake) == ["lenient"]


def test_readers_reject_partially_overwritten_partition(spark, lake, monkeypatch):
    days = [day(0), day(1)]
    ingest.ingest(lake, lines(spark, dict.fromkeys(days, [good("old")])), days)
    original_overwrite = lake.clean._overwrite

    def partially_overwrite_and_crash(df, *args):
        original_overwrite(df.limit(1), *args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.clean, "_overwrite", partially_overwrite_and_crash)
        ingest.ingest(lake, lines(spark, {DAY: [good("a"), good("b")]}), [DAY])
    reopened_lake = Lake(spark, lake.root.path)
    with pytest.raises(IncompletePartitionError, match=str(DAY)):
        reopened_lake.requests()
    assert values(reopened_lake.requests(day(1)), "request_id") == ["old"]
    ingest.resume(reopened_lake)
    assert get_stored_request_ids(reopened_lake) == ["a", "b", "old"]


def test_boms_round_trip_and_line_ids_are_deterministic_per_day(spark, lake):
    texts = ["\ufeff{}", *map(good, "abcde"), "\ufeff{}", *map(good, "fghij"), "oops"]
    raw_df = lines(spark, {day(-1): [good("other")] * 40, DAY: texts})
    encoded = [text.encode() for text in texts]
    expected_checksum = (
        DAY,
        len(texts),
        sum(map(len, encoded)),
        sum(map(zlib.crc32, encoded)),
    )
    for days, lines_per_file in ([day(-1), DAY], "2"), ([DAY], "0"):
        with (
            setting(spark, "spark.sql.files.maxRecordsPerFile", lines_per_file),
            setting(spark, "spark.sql.files.maxPartitionBytes", "100"),
        ):
            lake.raw.replace_days(raw_df, days)
            ingest.quarantine(lake, lake.raw.read(days))
            assert collect_sorted_tuples(lake.raw.checksums())[-1] == expected_checksum
        quarantined_rows = collect_sorted_tuples(
            lake.quarantine.read(), "line_id", "line_text"
        )
        assert quarantined_rows == [(1, "\ufeff{}"), (7, "\ufeff{}"), (13, "oops")]


def test_archive_preserves_bom_from_compressed_file(spark, lake, tmp_path):
    input_file = tmp_path / "inbox/2025/03/10/log.jsonl.gz"
    input_file.parent.mkdir(parents=True)
    input_file.write_bytes(gzip.compress("\ufeff{}\n{}\n".encode()))
    (report,) = ingest.ingest_files(
        lake, RawArchive(spark, str(tmp_path / "inbox")), [DAY]
    )
    assert (report.bad_lines, values(lake.raw.read(), "line_text")) == (
        1,
        ["{}", "\ufeff{}"],
    )


def test_resume_rebuilds_stale_clean_partition(spark, lake):
    ingest.ingest(lake, lines(spark, {DAY: [good("old")]}), [DAY])
    ingest.archive(lake, lines(spark, {DAY: [good("new")]}), [DAY], attempt=2)
    assert get_stored_request_ids(lake) == ["old"]
    ingest.resume(lake)
    assert get_stored_request_ids(lake) == ["new"]


def test_resume_skips_incomplete_raw_partition(spark, lake, caplog):
    lake.raw.replace_days(lines(spark, {DAY: [good("half")]}))
    lake.progress.mark([DAY], DayStatus.ARRIVING, attempt=1)
    assert ingest.resume(lake) == []
    assert "fetch it again" in caplog.text


def test_backfill_loads_only_missing_days_and_is_idempotent(spark, lake, tmp_path):
    ingest.ingest(lake, lines(spark, {day(0): [good("kept")]}), [day(0)])
    inbox = RawArchive(spark, str(tmp_path / "inbox"))
    lines_by_day = {day(0): [good("no")], day(1): [good("new")], day(2): ["oops"]}
    inbox.replace_days(lines(spark, lines_by_day))

    load = partial(ingest.ingest_files, lake, inbox)
    first_report, second_report = (
        ingest.backfill(lake, day(0), day(3), load) for _ in range(2)
    )
    assert first_report == ingest.BackfillReport([day(0)], [day(1)], [day(2), day(3)])
    assert second_report == ingest.BackfillReport(
        [day(0), day(1)], [], [day(2), day(3)]
    )
    assert get_stored_request_ids(lake) == ["kept", "new"]


def test_scheduled_runs_resolve_target_date_and_are_all_logged(
    spark, lake, tmp_path, caplog
):
    inbox = RawArchive(spark, str(tmp_path / "inbox"))
    inbox.replace_days(
        lines(spark, {day(0): [good("a"), ""], day(1): [good("unwanted")]})
    )

    schedule.run_scheduled(lake, inbox, datetime(2025, 3, 12), http_status=None)
    schedule.run_scheduled(lake, inbox, datetime(2025, 3, 13), day(-5))
    assert lake.raw.days() == lake.clean.days() == []

    non_utc_run_time = datetime(2025, 3, 10, 20, tzinfo=timezone(timedelta(hours=-7)))
    schedule.run_scheduled(lake, inbox, non_utc_run_time, past_due=True)
    assert get_stored_request_ids(lake) == ["a"]
    assert "past due" in caplog.text
    assert [
        row[1:] for row in collect_sorted_tuples(schedule.run_log(lake).read())
    ] == [
        (True, day(0), "loaded", 2, 1, 0, 1),
        (False, day(1), "failed", 0, 0, 0, 0),
        (False, day(-5), "skipped", 0, 0, 0, 0),
    ]
