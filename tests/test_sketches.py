"""Tests that sketch estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spendlake.operators import sketches
from spendlake.plans import traffic
from tests.comparing import read_table_rows, collect_sorted_tuples


def assert_distinct_counts(estimates, rows):
    request_count, *distinct_estimates = estimates
    assert request_count == len(rows)
    for estimate, column in zip(distinct_estimates, ("session_id", "user_name")):
        exact = len({row[column] for row in rows})
        assert abs(estimate - exact) <= 0.05 * exact


def test_monthly_distinct_counts_are_within_error_bounds(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table_rows(any_dir, "early_interactions", "interactions"):
        groups[row["log_date"].replace(day=1), row["source_app"]].append(row)
    actual = collect_sorted_tuples(traffic.approx_unique_sessions(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(groups)
    for month, source, *estimates in actual:
        assert_distinct_counts(estimates, groups[month, source])


def test_view_distinct_counts_deduplicate_sessions_across_days_and_sources(
    spark, any_dir
):
    rows = read_table_rows(any_dir, "interactions")
    views = read_table_rows(any_dir, "dashboard_views")
    actual = {
        view: counts
        for view, *counts in collect_sorted_tuples(
            traffic.approx_view_uniques(spark, any_dir)
        )
    }
    assert len(actual) == len(views)
    for view in views:
        start, end = view["start_date"], view["end_date"] or view["start_date"]
        rows_in_range = [row for row in rows if start <= row["log_date"] <= end]
        sources = view["sources"]
        view_rows = [
            row for row in rows_in_range if not sources or row["source_app"] in sources
        ]
        assert_distinct_counts(actual[view["view_id"]], view_rows)


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS session_id",
        "'' AS user_name",
        "'curl' AS source_app",
        "1 AS period",
    )
    sketches_df = sketches.build_hll_sketches(df, "period")
    estimates = [F.hll_sketch_estimate(name) for name in ("sessions", "users")]
    [(size_bytes, sessions, users)] = collect_sorted_tuples(
        sketches_df.select(F.length("sessions"), *estimates)
    )
    assert size_bytes < 17_000 and abs(sessions - 300_000) < 9000 and users == 1


def test_daily_latency_percentiles_are_within_half_percent_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table_rows(any_dir, "interactions"):
        if row["duration_s"] is not None and row["duration_s"] >= 0:
            groups[row["log_date"], row["cache_hit"]].append(row["duration_s"])
    actual = collect_sorted_tuples(traffic.approx_latency_percentiles(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for log_date, cache_hit, count, *estimates in actual:
        durations = sorted(groups[log_date, cache_hit])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def assert_heavy_hitters(actual, turn_counts):
    total = turn_counts.total()
    session_ids = [session for session, *_ in actual]
    assert len(session_ids) == len(set(session_ids))
    assert {
        session for session, count in turn_counts.items() if count > 0.002 * total
    } <= set(session_ids)
    for session, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            turn_counts[session]
            >= 0.001 * total
            >= abs(estimate - turn_counts[session])
        )


def test_heavy_hitter_sessions_are_within_error_bounds(spark, any_dir):
    turn_counts = Counter(
        row["session_id"] for row in read_table_rows(any_dir, "interactions")
    )
    assert_heavy_hitters(
        collect_sorted_tuples(traffic.approx_heavy_sessions(spark, any_dir)),
        turn_counts,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 310 = 1 THEN 'just heavy' "
        "WHEN id % 700 = 2 THEN 'just light' ELSE string(id) END AS session_id"
    )
    turn_counts = Counter(df.toArrow()["session_id"].to_pylist())
    actual = collect_sorted_tuples(sketches.find_heavy_hitter_sessions(df))
    assert [session for session, *_ in actual] == ["", "just heavy"]
    assert_heavy_hitters(actual, turn_counts)
