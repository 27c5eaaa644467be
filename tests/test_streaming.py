"""Streams across stops, restarts and repeated batches. Broken lines are made up for the tests."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spendlake import schema
from spendlake.jobs import tiering
from spendlake.sources.day_table import DayTable
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.streaming import ingest, retries
from tests.comparing import data_files, collect_sorted_tuples, values
from tests.rows import DAY, day, line, records, requests


def write_landing_file(lake, log_date, name, *raw_lines):
    folder = Path(lake.raw.folder.path, f"{log_date:%Y/%m/%d}")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.jsonl").write_text("\n".join(raw_lines))


def run_stream_to_completion(job, lake):
    job(lake, lake.path("checkpoint")).awaitTermination()


@contextmanager
def crashing_after(monkeypatch, owner, method):
    """Simulate a crash after the sink writes a micro-batch but before Spark commits it."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, method, call_then_raise)
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends requests to a source folder and reads it as a stream."""

    def append_requests(*overrides):
        requests(spark, *overrides).coalesce(1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        return spark.readStream.schema(schema.REQUESTS).parquet(str(tmp_path / "in"))

    return append_requests


def test_files_are_ingested_exactly_once_across_crash_and_restarts(lake, monkeypatch):
    write_landing_file(
        lake, DAY, "first", line(request_id="a"), line(request_id="a"), "oops"
    )
    with crashing_after(monkeypatch, DayTable, "append_batch"):
        run_stream_to_completion(ingest.append_new_files, lake)
    write_landing_file(lake, DAY, "second", line(request_id="b"))
    run_stream_to_completion(ingest.append_new_files, lake)
    files_before_rerun = data_files(lake.root)
    run_stream_to_completion(ingest.append_new_files, lake)

    assert data_files(lake.root) == files_before_rerun
    assert values(lake.requests(), "request_id") == ["a", "a", "b"]
    assert collect_sorted_tuples(lake.quarantine.read(), "log_date", "reasons") == [
        (DAY, "json")
    ]


@pytest.mark.parametrize("job", [ingest.append_new_files, ingest.rebuild_touched_days])
def test_line_with_byte_order_mark_is_quarantined_at_any_position(lake, job):
    write_landing_file(lake, DAY, "odd [name]", "\ufeff{}", "{}", "\ufeff{}")
    run_stream_to_completion(job, lake)
    quarantined_rows = collect_sorted_tuples(
        lake.quarantine.read(), "line_id", "line_text"
    )
    assert (lake.requests().count(), quarantined_rows) == (
        1,
        [(1, "\ufeff{}"), (3, "\ufeff{}")],
    )


def test_late_file_for_archived_day_adds_to_existing_rows(spark, lake):
    lake.clean.append(requests(spark, {"request_id": "archived"}))
    tiering.archive_before(lake, day(1))
    write_landing_file(lake, DAY, "late", line(request_id="late"))
    run_stream_to_completion(ingest.append_new_files, lake)
    assert values(lake.requests(), "request_id") == ["archived", "late"]


def test_late_file_rebuilds_only_its_partition(lake):
    write_landing_file(lake, day(0), "first", line(session_id="s"), "oops")
    write_landing_file(lake, day(1), "first", line(session_id="s"))
    run_stream_to_completion(ingest.rebuild_touched_days, lake)
    untouched_files = {
        name for name in data_files(lake.clean.folder) if str(day(1)) in name
    }

    write_landing_file(lake, day(0), "late", line(session_id="s"))
    run_stream_to_completion(ingest.rebuild_touched_days, lake)
    files_before_rerun = data_files(lake.clean.folder)
    run_stream_to_completion(ingest.rebuild_touched_days, lake)

    stored_df = ingest.clean_with_turns(lake).read()
    assert collect_sorted_tuples(stored_df, "log_date", "turns") == [
        (day(0), 2),
        (day(0), 2),
        (day(1), 1),
    ]
    assert values(lake.quarantine.read(), "line_text") == ["oops"]
    assert untouched_files <= files_before_rerun == data_files(lake.clean.folder)


@pytest.mark.parametrize("memory", [None, 30])
def test_deduplicates_retries_across_restarts_and_keeps_corrections(
    spark, deliver, tmp_path, memory
):
    output_path = str(tmp_path / "passed")
    checkpoint = str(tmp_path / "checkpoint")
    null_time_row = {"start_time": None, "cost_usd": None}
    empty_id_row = {"request_id": ""}
    second_batch = [
        null_time_row | {"log_date": day(9)},
        null_time_row | {"cost_usd": 2.0},
        empty_id_row,
    ]
    for batch in ([null_time_row, null_time_row, empty_id_row], second_batch):
        stream_df = deliver(*batch)
        table = DayTable(spark, output_path, schema.REQUESTS)
        if memory:
            retries.drop_recent_retries(
                stream_df, table, checkpoint, memory
            ).awaitTermination()
        else:
            retries.drop_retries(stream_df, output_path, checkpoint).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "request_id", "cost_usd"
    ) == [
        ("", 1.0),
        ("", 1.0),
        ("r", 2.0),
        ("r", None),
    ]


def test_deduplication_evicts_expired_state_without_dropping_late_rows(
    spark, deliver, tmp_path, monkeypatch
):
    table = DayTable(spark, str(tmp_path / "out"), schema.REQUESTS)
    checkpoint = tmp_path / "state"

    def run_batch(**day_offsets):
        stream_df = deliver(
            *(
                {"request_id": k, "log_date": day(n)}
                for k in day_offsets
                for n in day_offsets[k]
            )
        )
        query = retries.drop_recent_retries(
            stream_df, table, str(checkpoint), memory_days=1
        )
        query.awaitTermination()

    run_batch(daily=[0, 1, 2], paused=[0, 0], yesterday=[2])
    with crashing_after(monkeypatch, DayTable, "append_batch"):
        run_batch(daily=[2, 3, 4], paused=[2], yesterday=[3])
    run_batch(late=[-50, -50], daily=[-50], paused=[1])

    expected = [
        ("daily", 0),
        ("late", -50),
        *(("paused", n) for n in (0, 1, 2)),
        ("yesterday", 2),
    ]
    assert collect_sorted_tuples(table.read(), "request_id", "log_date") == [
        (k, day(n)) for k, n in expected
    ]
    state_path = Journal(Folder(spark, str(checkpoint / "memory"))).read()["versions"]
    assert values(spark.read.parquet(state_path), "request_id") == [
        "daily",
        "yesterday",
    ]
