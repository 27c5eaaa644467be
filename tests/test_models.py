"""Tests that model fits match NumPy and trained models beat naive baselines on holdout data."""

import statistics
from collections import defaultdict
from datetime import date, datetime
from random import Random

import numpy as np
import pytest

from spendlake.models import (
    forecast,
    prices,
    response_time,
    segments,
    source_classifier,
)
from spendlake.sources import tables
from tests.comparing import (
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
    values,
)
from tests.rows import at, day, frame, records, requests


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_non_identifiable_token_prices_are_null(spark):
    samples_by_model = {
        "embedding": [(10, 0, 2e-5), (30, 0, 6e-5)],
        "free": [(1, 2, 0.0), (3, 1, 0.0)],
        "proportional": [(30, 7, 1.0), (90, 21, 3.0)],
        "silent": [(0, 0, 1.0), (0, 0, 2.0)],
    }
    columns = ("model", "prompt_tokens", "completion_tokens", "cost_usd")
    rows = [
        dict(zip(columns, (model, *row)))
        for model, samples in samples_by_model.items()
        for row in samples
    ]
    assert_same_rows(
        collect_sorted_tuples(
            prices.fit_token_prices(requests(spark, *rows), min_requests=2)
        ),
        [
            ("embedding", 2, 2.0, None, 1.0),
            ("free", 2, 0.0, 0.0, None),
            ("proportional", 2, None, None, None),
            ("silent", 2, None, None, None),
        ],
    )


@pytest.mark.parametrize("offsets", [range(7), [0, 1, 2, 3, 4, 5, 7, 8, 9]])
def test_forecast_requires_all_weekdays_and_one_repeated_weekday(spark, offsets):
    requests_df = requests(spark, *({"log_date": day(offset)} for offset in offsets))
    assert values(forecast.forecast_cost(requests_df), "forecast_usd") == [None] * 14


def response_times(data_dir, held_out):
    return {
        row["record_id"]: (row["end_time"] - row["start_time"]).total_seconds()
        for row in read_table_rows(data_dir, "spend_records")
        if row["start_time"]
        and row["end_time"]
        and row["end_time"] >= row["start_time"]
        if (row["start_time"] >= datetime(2025, 5, 22)) == held_out
    }


def test_unseen_models_and_request_types_fall_back_to_coarser_fits(spark):
    def make_record(completion_tokens, **overrides):
        timing = {
            "start_time": at(0),
            "end_time": at(1 + (completion_tokens or 0) / 100),
        }
        return (
            timing
            | {"prompt_tokens": 10, "completion_tokens": completion_tokens}
            | overrides
        )

    train_df = records(
        spark, *(make_record(tokens) for tokens in range(100, 1000, 100))
    )
    test_df = records(
        spark,
        make_record(800, model="new"),
        make_record(None),
        make_record(800, cache_hit=True),
    )
    model = response_time.train(response_time.build_labeled_examples(train_df))
    predictions_df = response_time.predict(
        response_time.build_labeled_examples(test_df), model
    )
    estimates = [
        seconds
        for _, seconds in collect_sorted_tuples(
            predictions_df, "record_id", "predicted_s"
        )
    ]
    assert estimates == pytest.approx([9, 6, 9], rel=0.01)


def test_holdout_labels_do_not_leak_into_classifier(spark):
    def make_session(index, log_date, source, prompt_tokens):
        ids = {"session_id": f"{log_date}-{source}-{index}", "user_name": source}
        return ids | {
            "log_date": log_date,
            "source_app": source,
            "prompt_tokens": prompt_tokens,
        }

    profiles = [
        (day(-1), "a", 10),
        (day(-1), "b", 9000),
        (day(0), "a", 9000),
        (day(0), "b", 10),
    ]
    requests_df = requests(
        spark,
        *(make_session(index, *profile) for profile in profiles for index in range(20)),
    )
    predictions_df = source_classifier.classify_sessions(requests_df, test_from=day(0))
    assert values(
        source_classifier.count_holdout_errors(predictions_df), "error_pct"
    ) == [100.0, 100.0]


def test_user_segments_form_compact_clusters(spark, data_dir):
    rows = collect_sorted_tuples(
        segments.segment_users(tables.requests(spark, data_dir))
    )
    features, labels = np.log1p([row[1:5] for row in rows]), np.array(
        [row[5] - 1 for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_users_with_identical_features_share_one_segment(spark):
    requests_df = requests(spark, *({"user_name": name} for name in "abc"))
    assert values(segments.segment_users(requests_df), "segment") == [1, 1, 1]
