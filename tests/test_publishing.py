"""Tests for the dashboard's published DataFrames and the pseudonymized research export."""

import hmac
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from spendlake.jobs import exports
from spendlake.jobs.dashboard import Dashboard
from spendlake.sources.days import today
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.rows import DAY, day, history, records, requests

# Dummy secrets used only in tests.
SECRET = "correct horse"
OTHER_SECRET = "battery staple"


def test_dashboard_defaults_to_last_30_days_and_excludes_grader(spark, tmp_path):
    dated_rows = [{"log_date": today() - timedelta(days=age)} for age in (0, 30, 31)]
    requests_df = requests(
        spark, *dated_rows, {"log_date": today(), "source_app": "SafeMind"}
    )
    dashboard = Dashboard(spark, str(tmp_path))
    assert dashboard.refresh(requests_df)
    assert collect_sorted_tuples(dashboard.frame("kpi"), "requests", "avg_turns") == [
        (2, 3.0)
    ]
    assert collect_sorted_tuples(dashboard.frame("source")) == [
        ("SafeMind", 1, 2),
        ("curl", 2, 1),
    ]
    assert collect_sorted_tuples(dashboard.frame("records"), "position", "turns") == [
        (1, 3),
        (2, 3),
    ]
    assert collect_sorted_tuples(dashboard.frame("session_cost")) == [
        ("s", 2.0, 3, "curl")
    ]
    assert collect_sorted_tuples(
        dashboard.frame("response_times"), "bin_start", "requests"
    ) == [(2.0, 2)]
    assert collect_sorted_tuples(dashboard.frame("turns_histogram")) == [(3, 1, 1)]


def test_refresh_warns_on_empty_date_range_but_publishes_empty_filter_result(
    spark, tmp_path, caplog
):
    requests_df = requests(spark, {}, {"log_date": day(1)})
    dashboard = Dashboard(spark, str(tmp_path))
    assert dashboard.refresh(requests_df, DAY, sources=["other"])
    assert not dashboard.refresh(requests_df, day(5), day(9))
    assert "No data" in caplog.text
    metrics = {
        (panel, label): amount
        for panel, label, amount in collect_sorted_tuples(dashboard.figures())
    }
    assert metrics["kpi", "requests"] == metrics["tokens", "prompt"] == 0
    assert (metrics["kpi", "avg_turns"], metrics["source", "curl"]) == (None, 1)
    assert dashboard.unused_folders() == []


def test_model_and_turns_filters_apply_to_all_frames_except_source(spark, tmp_path):
    long_session = [{"session_id": "long", "duration_s": 900.0}] * 4
    requests_df = requests(
        spark, {}, {}, {"model": "other"}, {"session_id": "short"}, *long_session
    )
    dashboard = Dashboard(spark, str(tmp_path))
    dashboard.refresh(requests_df, DAY, sources=[], models=["wren-1"], turns=(2, 3))
    expected = {
        "caption": (2, "2025-03-10 to 2025-03-10", "All"),
        "session_tokens": ("s", 20, 10),
        "turns": (3, 1),
        "model": ("wren-1", 2, 100.0, 1),
        "daily_cost": (DAY, 2, 2.0),
        "top_users": ("ada", 2.0, 2, 1),
        "response_times": (2, False, 2.0, 1.0, 2),
        "source": ("curl", 8, 1),
    }
    assert {
        name: collect_sorted_tuples(dashboard.frame(name)) for name in expected
    } == {name: [row] for name, row in expected.items()}
    assert collect_sorted_tuples(dashboard.frame("records"), "position", "turns") == [
        (1, 3),
        (2, 3),
    ]


def test_refresh_prunes_partitions_outside_date_range(spark, lake):
    lake.clean.append(requests(spark, {}, {"log_date": day(1)}))
    # Deliberately corrupted for the test.
    Path(
        lake.clean.folder.path, f"log_date={day(1)}", "part-broken.parquet"
    ).write_text("no table")
    dashboard = Dashboard(spark, lake.path("dashboard"))
    assert dashboard.refresh(lake.requests(), DAY)
    assert values(dashboard.frame("caption"), "records") == [1]


@pytest.fixture
def usage(spark):
    names = ["ada", "ada", "Ada", "ada ", "", None]
    # The chat turn is synthetic.
    sensitive_fields = history("a private prompt") | {
        "metadata": {"user_api_key_alias": "private-alias"}
    }
    return records(
        spark,
        *(sensitive_fields | {"user_name": name, "session_id": name} for name in names),
    )


def test_pseudonyms_are_hmacs_that_differ_by_column_and_secret(usage, tmp_path):
    def compute_hmac(secret, column, name):
        key = exports.derive_column_key(secret, column)
        return hmac.new(key, name.encode(), "sha256").hexdigest() if name else None

    pseudonyms = set()
    for secret in (SECRET, OTHER_SECRET):
        export_df = exports.export_pseudonymous_usage(
            usage, secret, str(tmp_path / str(len(secret)))
        )
        actual = collect_sorted_tuples(
            export_df, "record_id", "user_key", "session_key"
        )
        assert actual == [
            (
                record_id,
                compute_hmac(secret, "user_name", name),
                compute_hmac(secret, "session_id", name),
            )
            for record_id, name in collect_sorted_tuples(
                usage, "record_id", "user_name"
            )
        ]
        pseudonyms |= {key for _, *row_keys in actual for key in row_keys if key}
    assert len(pseudonyms) == 3 * 2 * 2


def test_export_omits_sensitive_data_and_never_overwrites(usage, tmp_path):
    path = tmp_path / "export"
    export_df = exports.export_pseudonymous_usage(usage, SECRET, str(path))
    assert values(export_df, "user_message_count") == [1] * 6
    assert "private" not in str(collect_dicts(export_df))
    assert not any(
        SECRET.encode() in file.read_bytes() for file in Path(path).iterdir()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_pseudonymous_usage(usage, SECRET, str(path))
    with pytest.raises(ValueError, match="secret"):
        exports.export_pseudonymous_usage(usage, "", str(tmp_path / "other"))


def test_query_plan_does_not_leak_hmac_key(usage, capsys):
    exports.pseudonymize_usage(usage, SECRET).explain("extended")
    plans = capsys.readouterr().out.lower()
    key = exports.derive_column_key(SECRET, "user_name")
    assert "sha2" in plans and SECRET not in plans
    assert not any(
        bytes(byte ^ pad for byte in key[:8]).hex() in plans for pad in (0, 0x36, 0x5C)
    )
