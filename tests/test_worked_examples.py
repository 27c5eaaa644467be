"""Small examples whose answers were worked out by hand. All rows are made up for the tests."""

from datetime import date

import pytest

from spendlake.plans import named_queries
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.odd_tables import write_tables
from tests.rows import DAY, at, day, line, lines, records, requests


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that checks a named query's result. Omitted input tables are empty."""

    def assert_query_result(query_name, expected, **tables):
        folder = write_tables(
            tmp_path, {table: collect_dicts(df) for table, df in tables.items()}
        )
        assert_same_rows(
            collect_sorted_tuples(named_queries()[query_name](spark, folder)), expected
        )

    return assert_query_result


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_cost_trend_window_spans_month_boundary(spark, expect):
    rows = rows_to_dicts(
        "request_date cost_usd", (day(-11), 6.0), (day(-9), 3.0), (day(-4), 4.0)
    )
    expected = [
        (date(2025, 2, 27), 6.0, 6.0, 6.0, None),
        (date(2025, 2, 28), 0.0, 3.0, 6.0, None),
        (date(2025, 3, 1), 3.0, 3.0, 3.0, None),
        (date(2025, 3, 2), 0.0, 2.25, 3.0, None),
        (date(2025, 3, 3), 0.0, 1.8, 3.0, None),
        (date(2025, 3, 4), 0.0, 1.5, 3.0, None),
        (date(2025, 3, 5), 0.0, 9 / 7, 3.0, None),
        (date(2025, 3, 6), 4.0, 1.0, 7.0, 6.0),
    ]
    expected_with_source = [("curl", *row) for row in expected]
    expect(
        "daily_cost_trend", expected_with_source, interactions=requests(spark, *rows)
    )


def test_corrected_request_is_charged_once_to_latest_api_key(spark, expect):
    old_metadata, team_metadata = (
        {"user_api_key_alias": alias} for alias in ("old", "team")
    )
    rows = rows_to_dicts(
        "request_id metadata user_name spend total_tokens",
        ("r", old_metadata, "ada", 9.0, 90),
        ("r", team_metadata, "cy", 2.0, 20),
        ("", team_metadata, "bo", float("nan"), 5),
        ("", None, "", 1.0, None),
    )
    expected = [("team", 2, 2, 25, 2.0, "bo"), ("unknown", 1, 1, 0, 1.0, "unknown")]
    expect("spend_by_api_key", expected, spend_records=records(spark, *rows))


def test_spend_is_split_between_distinct_tags(spark, expect):
    rows = rows_to_dicts(
        "request_tags user_name spend",
        (["a", "b", "a", "", None], "ada", 4.0),
        (["a"], "", 1.0),
        (None, "bo", 3.0),
    )
    expected = [("", 1, 1, 3.0, 3.0), ("a", 2, 1, 5.0, 3.0), ("b", 1, 1, 4.0, 2.0)]
    expect("spend_by_tag", expected, spend_records=records(spark, *rows))


def test_spend_concentration_breaks_ties_by_user_name(spark, expect):
    rows = rows_to_dicts(
        "user_name cost_usd", ("cy", 0.1), ("cy", 0.2), ("bo", 0.3), ("ed", 0.4)
    )
    expected = [
        ("ed", 0.4, 1, 40.0, 40.0),
        ("bo", 0.3, 2, 30.0, 70.0),
        ("cy", 0.3, 3, 30.0, 100.0),
    ]
    expect("user_spend_concentration", expected, interactions=requests(spark, *rows))


def test_spend_spike_must_exceed_mean_plus_three_stddevs_and_one_cent(spark, expect):
    # The baseline has a mean of 2 and a sample standard deviation of 1.
    baseline = [1.0, 1.0, 2.0, 3.0, 3.0]
    costs = {
        "ada": [*baseline, 5.02],
        "bo": [*baseline, 5.01],
        "cy": [*baseline[:4], 99.0],
    }
    rows = [
        (user, day(n), cost) for user in costs for n, cost in enumerate(costs[user])
    ]
    interactions_df = requests(
        spark, *rows_to_dicts("user_name request_date cost_usd", *rows)
    )
    expect(
        "user_spend_spikes",
        [("ada", day(5), 5.02, 5, 2.0, 5.01)],
        interactions=interactions_df,
    )


def test_cache_savings_prices_hits_using_cost_of_misses(spark, expect):
    rows = rows_to_dicts(
        "cache_hit prompt_tokens completion_tokens cost_usd duration_s",
        (False, 80, 20, 2.0, 4.0),
        (False, 900, 0, None, -1.0),
        (True, 40, 10, 0.25, 0.5),
    )
    expect(
        "cache_savings",
        [("wren-1", 3, 1, 0.75, 0.5, 4.0)],
        interactions=requests(spark, *rows),
    )


def test_turn_numbers_are_bucketed_by_powers_of_two(spark, expect):
    turns = [
        ("s", at(3), 30),
        ("s", None, 70),
        ("s", at(1), 10),
        ("s", at(2), 20),
        ("t", at(9), 2),
    ]
    rows = rows_to_dicts(
        "session_id start_time prompt_tokens", *turns, ("", at(0), 999)
    )
    expected = [
        (1, 2, 2, 6.0, 5.0, 1.0),
        (2, 2, 1, 25.0, 5.0, 1.0),
        (4, 1, 1, 70.0, 5.0, 1.0),
    ]
    expect("tokens_by_turn_number", expected, interactions=requests(spark, *rows))


def test_model_switches_are_counted_within_sessions(spark, expect):
    session_models = {"s": "aabab", "t": "ac", "": "ca"}
    turns = [
        (session, at(n), model)
        for session in session_models
        for n, model in enumerate(session_models[session])
    ]
    interactions_df = requests(
        spark, *rows_to_dicts("session_id start_time model", *turns)
    )
    expected = [
        ("a", "b", 2, 1, 200 / 3),
        ("a", "c", 1, 1, 100 / 3),
        ("b", "a", 1, 1, 100.0),
    ]
    expect("model_switches", expected, interactions=interactions_df)


def test_audit_flags_both_rows_of_request_id_duplicated_across_days(spark, expect):
    invalid_row = {"request_id": "", "cost_usd": None, "total_tokens": 1}
    failed_checks = "no_request_id", "no_cost", "token_mismatch"
    expected = [(DAY, check, 1, 50.0, 0.0) for check in failed_checks]
    expected += [
        (DAY, "repeated_id", 1, 50.0, 1.0),
        (day(1), "repeated_id", 1, 100.0, 1.0),
    ]
    interactions_df = requests(spark, {}, invalid_row, {"log_date": day(1)})
    expect("clean_store_audit", expected, interactions=interactions_df)


def test_late_arrival_report_tracks_cumulative_completeness(spark, expect):
    rows = [{"log_date": day(lag)} for lag in (-1, 0, 0, 3)] + [{"request_date": None}]
    expected = [
        (DAY, -1, 1, 1.0, 25.0),
        (DAY, 0, 2, 2.0, 75.0),
        (DAY, 3, 1, 1.0, 100.0),
    ]
    expect("late_arrival_report", expected, interactions=requests(spark, *rows))


def test_field_profile_distinguishes_types_and_counts_only_json_objects(spark, expect):
    lines_by_date = {
        DAY: ['{"n": 7}', "{}", "[7]", "oops"],
        day(2): ['{"n": "7"}', '{"n": 0.5, "N": null}'],
    }
    expected = [
        ("n", "number", 2, 50.0, DAY, day(2)),
        ("n", "string", 1, 25.0, day(2), day(2)),
        ("N", "null", 1, 25.0, day(2), day(2)),
    ]
    expect("raw_field_profile", expected, spend_log_lines=lines(spark, lines_by_date))


def test_rerun_changes_compares_last_line_per_request_id(spark, expect):
    old_rows = [("same", 1), ("gone", 2), ("dearer", 9), ("dearer", 3)]
    new_rows = [("same", "1.0"), ("dearer", 9), ("fresh", "NaN"), ("", 5)]
    original_df, rerun_df = (
        lines(
            spark,
            {
                DAY: [
                    line(request_id=request_id, spend=cost) for request_id, cost in rows
                ]
            },
            run_id,
        )
        for run_id, rows in enumerate([old_rows, new_rows], 1)
    )
    expected = [
        (2, DAY, "gone", "removed", 2.0, 0, None, None),
        (2, DAY, "dearer", "changed", 3.0, 0, 9.0, 0),
        (2, DAY, "fresh", "added", None, None, None, 0),
    ]
    expect(
        "rerun_changes", expected, spend_log_lines=original_df, rerun_log_lines=rerun_df
    )


def test_retention_counts_users_returning_after_inactive_week(spark, expect):
    # day(0), 2025-03-10, is a Monday.
    visits = [
        ("ada", day(0)),
        ("bo", day(6)),
        ("bo", day(14)),
        ("cy", day(7)),
        ("unknown", day(0)),
    ]
    interactions_df = requests(spark, *rows_to_dicts("user_name request_date", *visits))
    expected = [(DAY, 0, 2, 2, 100.0), (DAY, 2, 1, 2, 50.0), (day(7), 0, 1, 1, 100.0)]
    expect("user_retention_cohorts", expected, interactions=interactions_df)
