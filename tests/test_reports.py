"""Report tests using small hand-computed examples and edge cases."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlake.functions.labels import DEFAULT_SOURCES
from spendlake.functions.measures import bin_width
from spendlake.operators import (
    adoption,
    conversations,
    histograms,
    load,
    overview,
    sessions,
    spend,
)
from spendlake.plans import dashboard, load_reference_sql
from spendlake.plans.sessions import session_scatter_sample
from tests.comparing import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    values,
)
from tests.rows import NOON, at, day, frame, history, records, requests


def test_source_filter_changes_kpis_but_not_session_turn_counts(spark):
    df = requests(
        spark,
        {"session_id": "mixed", "cost_usd": 2.0, "cache_hit": True},
        {"session_id": "mixed", "cost_usd": 4.0, "source_app": "SafeMind"},
        {"session_id": "graded", "cost_usd": 3.0, "source_app": "SafeMind"},
        {"session_id": "", "cost_usd": None},
    )
    kpis_df = overview.compute_kpis(
        df, {"default": DEFAULT_SOURCES, "all": (), "none": ["other"]}
    )
    assert_same_rows(
        collect_sorted_tuples(kpis_df),
        [
            ("default", 2, 2, 2.0, 30, 1.5, 50.0, 1.0),
            ("all", 4, 3, 9.0, 60, 4 / 3, 25.0, 3.0),
            ("none", 0, 0, 0.0, 0, None, None, 0.0),
        ],
    )


def test_top_users_treats_floating_point_differences_as_ties(spark):
    costs = [("zed", 0.1), ("zed", 0.2), ("amy", 0.3), ("low", 0.25)]
    df = requests(
        spark, *({"user_name": user, "cost_usd": cost} for user, cost in costs)
    )
    top_users_df = overview.top_users(df, overview.spend_sort_order(), count=2)
    assert collect_sorted_tuples(top_users_df, "position", "user_name") == [
        (1, "amy"),
        (2, "zed"),
    ]


def test_bin_widths(spark):
    expected_widths = {
        0.0: 1,
        0.1: 0.005,
        2.0: 0.1,
        19.0: 1,
        20.0: 1,
        20.5: 2,
        101.0: 10,
        2e4: 1000,
    }
    spans_df = frame(spark, "span double", [(span,) for span in expected_widths])
    assert (
        dict(
            collect_sorted_tuples(
                spans_df.withColumn("width", bin_width(F.col("span"), 20))
            )
        )
        == expected_widths
    )


def test_negative_response_times_get_negative_bins(spark):
    df = requests(
        spark, *({"duration_s": seconds} for seconds in (-0.5, 0.0, 1.9, 30.0, None))
    )
    histogram_df = histograms.response_time_histogram(df)
    assert collect_sorted_tuples(histogram_df, "bin_start", "requests") == [
        (-2.0, 1),
        (0.0, 2),
        (30.0, 1),
    ]


def test_turns_are_counted_over_date_range_or_per_day(spark):
    df = requests(
        spark, {"log_date": day(0)}, {"log_date": day(1)}, {"log_date": day(1)}
    )
    assert values(sessions.with_turns(df), "turns") == [3, 3, 3]
    assert values(sessions.with_turns(df, per_day=True), "turns") == [1, 2, 2]


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    start_offsets = [0, 0, 1800, 3600, 5400.000001]
    df = requests(
        spark,
        *({"session_id": "", "start_time": at(offset)} for offset in start_offsets),
    )
    sessions_df = sessions.infer_sessions(df)
    assert collect_sorted_tuples(sessions_df, "first_start", "turns") == [
        (NOON, 4),
        (at(5400.000001), 1),
    ]


def test_peak_concurrency_carries_over_midnight_and_adjacent_requests_do_not_overlap(
    spark,
):
    hour_ranges = [(0, 1), (1, 2), (11, 13), (11.5, 13), (14, 15)]
    intervals = [
        {"start_time": at(3600 * start), "end_time": at(3600 * end)}
        for start, end in hour_ranges
    ]
    assert collect_sorted_tuples(
        load.peak_concurrency(requests(spark, *intervals))
    ) == [
        (day(0), 4, 2, datetime(2025, 3, 10, 23, 30)),
        (day(1), 1, 2, datetime(2025, 3, 11)),
    ]


def test_user_stays_weekly_active_for_seven_days(spark):
    df = requests(spark, {"request_date": day(0)}, {"request_date": day(8)})
    daily_counts = collect_sorted_tuples(
        adoption.active_users(df), "request_date", "users_7d", "new_users"
    )
    assert [row[1:] for row in daily_counts] == [(1, 1), *[(1, 0)] * 6, (0, 0), (1, 0)]


def test_user_and_api_key_with_same_name_are_not_linked(spark):
    user_keys = [
        ("ada", "k1"),
        ("bo", "k1"),
        ("bo", "k2"),
        ("cy", "k2"),
        ("di", "ada"),
        ("ed", ""),
    ]
    df = records(
        spark,
        *(
            {"user_name": user, "metadata": {"user_api_key_alias": key}}
            for user, key in user_keys
        ),
    )
    assert collect_sorted_tuples(spend.key_sharing_groups(df)) == [
        *((user, "ada", 3, 2, 4.0) for user in ("ada", "bo", "cy")),
        ("di", "di", 1, 1, 1.0),
        ("ed", "ed", 1, 0, 1.0),
    ]


def test_thread_reconstruction_handles_truncated_history_and_uses_latest_parent(spark):
    # The chat turns here and below are synthetic test data.
    df = records(
        spark,
        history("a"),
        history("a"),
        history("a", "b"),
        history("b", "b") | {"session_id": None},
        history("b", "c") | {"user_name": "someone else"},
    )
    assert collect_sorted_tuples(conversations.reconstruct_threads(df)) == [
        (1, None, 1, 0, 1),
        (2, None, 2, 0, 3),
        (3, 2, 2, 1, 3),
        (4, 3, 2, 2, 3),
        (5, None, 5, 0, 1),
    ]


def test_long_prompts_differing_only_in_suffix_are_not_missed_cache_hits(spark):
    long_prefix = "word " * 50_000
    df = records(
        spark,
        history(long_prefix + "a"),
        history(long_prefix + "b"),
        history(long_prefix + "a") | {"start_time": at(60 + 86_400)},
        history(long_prefix + "a") | {"start_time": at(60 + 2 * 86_400 + 1e-6)},
    )
    assert collect_sorted_tuples(conversations.missed_cache_hits(df)) == [
        (3, 1, 86_400.0, 1.0)
    ]


def test_exactly_50_percent_word_overlap_counts_as_rephrasing(spark):
    questions = [
        "fix my bug",
        "Fix my TEST!",
        "???",
        "my test hangs",
        "write docs",
        "write docs",
    ]
    rephrased_df = conversations.rephrased_questions(
        records(spark, *map(history, questions))
    )
    assert collect_sorted_tuples(rephrased_df) == [
        (1, "s", 4, 3, 3.0),
        (5, "s", 6, 2, 2.0),
    ]


def test_raw_records_table_is_complete_and_written_in_position_order(
    spark, any_dir, uncoalesced
):
    rows = read_table_rows(any_dir, "interactions")
    rows_in_range = [
        row for row in rows if row["log_date"].replace(day=1) == date(2025, 3, 1)
    ]
    turn_counts = Counter(row["session_id"] for row in rows_in_range)
    expected = [
        tuple(
            (row | {"turns": turn_counts[row["session_id"]]})[name]
            for name in sessions.RECORD_COLUMNS
        )
        for row in rows_in_range
        if row["source_app"] != "SafeMind"
    ]
    records_df = dashboard.raw_records_table(spark, any_dir)
    assert_same_rows(collect_sorted_tuples(records_df.drop("position")), expected)

    folders = {Path(urlparse(uri).path).parent for uri in records_df.inputFiles()}
    files = sorted(path for folder in folders for path in folder.glob("part-*"))
    written_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert [row["position"] for row in written_rows] == list(
        range(1, len(expected) + 1)
    )
    dates = [row["request_date"] or date.min for row in written_rows]
    assert dates == sorted(dates, reverse=True)


def test_scatter_sample_returns_reference_points_up_to_per_source_limit(spark, any_dir):
    _, points = run_sql(any_dir, load_reference_sql("session_cost"))
    source_counts = Counter(source for *_, source in points)
    sample_df = session_scatter_sample(spark, any_dir, per_source=25)

    expected_slots = [
        (source, n + 1, size)
        for source, size in source_counts.items()
        for n in range(min(size, 25))
    ]
    assert collect_sorted_tuples(
        sample_df, "source_app", "slot", "source_sessions"
    ) == sorted(expected_slots)
    sampled_ids = set(values(sample_df, "session_id"))
    actual = collect_sorted_tuples(
        sample_df, "session_id", "total_cost", "turns", "source_app"
    )
    assert_same_rows(actual, [point for point in points if point[0] in sampled_ids])


def test_scatter_sample_is_deterministic_and_unbiased_by_cost(spark):
    points_df = spark.range(4000).selectExpr(
        "string(id) AS session_id",
        "double(id) AS total_cost",
        "id AS turns",
        "'curl' AS source_app",
    )

    def sample_costs(df, seed):
        return values(sessions.sample_points(df, 400, seed), "total_cost")

    sample = sample_costs(points_df, seed=1)
    assert (
        sample
        == sample_costs(points_df.repartition(3), seed=1)
        != sample_costs(points_df, seed=2)
    )
    assert sum(sample) / len(sample) == pytest.approx(2000, rel=0.1)
