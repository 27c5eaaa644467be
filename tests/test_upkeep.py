"""Tests for deduplication, merging corrections, rollup refreshes and storage tiering."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from spendlake.jobs import ingest, rollups, tiering
from spendlake.jobs.sql import run_sql
from spendlake.plans.upkeep import dedupe_requests
from spendlake.sources.month_table import IncompleteCopyError, MonthTable
from tests.comparing import (
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
    values,
)
from tests.rows import DAY, day, line, lines, requests


def test_deduplication_keeps_one_original_row_per_date_and_request_id(spark, any_dir):
    rows = read_table_rows(any_dir, "interactions")
    columns = [
        "log_date",
        "request_id",
        "session_id",
        "user_name",
        "total_tokens",
        "cost_usd",
    ]
    key_counts = Counter(
        (row["log_date"], row["request_id"]) for row in rows if row["request_id"]
    )
    expected = [(*key, count) for key, count in key_counts.items()]
    expected += [(row["log_date"], "", 1) for row in rows if not row["request_id"]]

    deduplicated_df = dedupe_requests(spark, any_dir)
    assert collect_sorted_tuples(
        deduplicated_df, "log_date", "request_id", "copies"
    ) == sorted(expected)
    source_row_counts = Counter(tuple(row[name] for name in columns) for row in rows)
    assert (
        Counter(collect_sorted_tuples(deduplicated_df, *columns)) <= source_row_counts
    )


def test_session_table_skips_replayed_day_and_rejects_changed_day(spark, tmp_path):
    table = rollups.SessionTable(spark, str(tmp_path))
    second_day_df = requests(
        spark, {"log_date": day(1)}, {"log_date": day(1), "session_id": "t"}
    )
    assert table.apply(requests(spark, {})) == [day(0)]
    assert table.apply(second_day_df) == [day(1)]
    assert table.apply(second_day_df) == []
    with pytest.raises(rollups.ChangedDayError, match=str(DAY)):
        table.apply(requests(spark, {"cost_usd": 9.0}))
    assert collect_sorted_tuples(table.read(), "session_id", "turns", "cost_usd") == [
        ("s", 2, 2.0),
        ("t", 1, 1.0),
    ]


def test_rollup_refresh_removes_contribution_of_cleared_partition(spark, lake):
    late_row = {"log_date": day(1), "request_date": day(0), "cost_usd": 5.0}
    lake.clean.append(requests(spark, {}, late_row))
    rollup = rollups.DailyRollup(spark, lake.path("daily_rollup"))
    rollups.refresh_all(lake, [day(0), day(1)])
    assert collect_sorted_tuples(rollup.read(), "request_date", "cost_usd") == [
        (day(0), 6.0)
    ]

    lake.replace_requests(requests(spark), [day(1)])
    for _ in range(2):
        rollups.refresh_all(lake, [day(1)])
        assert collect_sorted_tuples(rollup.read(), "request_date", "cost_usd") == [
            (day(0), 1.0)
        ]
    assert values(
        rollups.SessionTable(spark, lake.path("sessions")).read(), "turns"
    ) == [1]


def test_incremental_archiving_keeps_every_row_in_exactly_one_tier(spark, lake):
    days = [date(2025, 1, 31), date(2025, 2, 1), date(2025, 2, 20), date(2025, 3, 1)]
    df = requests(
        spark, *({"log_date": log_date, "cost_usd": None} for log_date in days * 2)
    )
    lake.clean.append(df)

    assert tiering.archive_before(lake, date(2025, 2, 2)) == days[:2]
    assert tiering.archive_before(lake, date(2025, 3, 1)) == days[2:3]
    assert tiering.archive_before(lake, date(2025, 3, 1)) == []

    assert collect_sorted_tuples(lake.requests()) == collect_sorted_tuples(df)
    assert (lake.cool.days(), lake.clean.days()) == (days[:3], days[3:])
    assert len(lake.cool.read_days(days).inputFiles()) == 2
    assert len(lake.cool.unused_folders()) == 1
    assert [Path(folder).exists() for folder in lake.clean.unused_folders()] == [
        True
    ] * 3
    assert collect_dicts(run_sql(lake, "SELECT count(*) AS n FROM clean_requests")) == [
        {"n": 8}
    ]


def test_incomplete_archive_copy_does_not_drop_source_partition(
    spark, lake, monkeypatch
):
    lake.clean.append(requests(spark, {}, {}))
    original_write = MonthTable._write

    def write_incomplete_copy(table, df, version):
        original_write(table, df.limit(1), version)

    monkeypatch.setattr(MonthTable, "_write", write_incomplete_copy)
    with pytest.raises(IncompleteCopyError):
        tiering.archive_before(lake, day(1))
    assert (lake.clean.days(), lake.cool.days()) == ([DAY], [])
    assert lake.requests().count() == 2


def test_archived_partition_is_skipped_by_backfill_but_can_be_overwritten(spark, lake):
    lake.clean.append(requests(spark, {"log_date": day(0)}, {"log_date": day(1)}))
    tiering.archive_before(lake, day(2))
    refetched_df = lines(spark, {day(0): [line(request_id="new")], day(1): [""]})
    assert ingest.backfill(lake, day(0), day(1), lambda missing_days: []).present == [
        day(0),
        day(1),
    ]

    ingest.apply_reruns(lake, refetched_df)
    assert values(lake.requests(), "request_id") == ["new"]
    tiering.archive_before(lake, day(2))
    assert values(lake.requests(), "request_id") == ["new"]
