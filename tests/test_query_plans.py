"""Regression tests for the physical plan optimizations that let queries scale."""

import re

import pytest

from spendlake.jobs.sql import run_sql
from spendlake.operators import cleaning, views
from spendlake.plans import named_queries
from spendlake.sources import tables
from tests.comparing import physical_plan
from tests.rows import DAY, requests
from tests.settings import setting


@pytest.fixture
def plan_of(spark, data_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield lambda name: physical_plan(named_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_view_kpis",
        "response_time_histogram",
        "daily_cost_trend",
        "rerun_changes",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_cost")
    assert "In(source_app" in plan
    assert (
        "ReadSchema: struct<request_date:date,cost_usd:double,source_app:string>"
        in plan
    )


def test_message_count_prunes_nested_content_field(plan_of):
    assert "messages:array<struct<role:string>>" in plan_of("conversation_growth")


def test_limits_are_applied_before_the_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_users_by_spend")
    assert re.search("WindowGroupLimit .* Partial", plan_of("session_scatter_sample"))


def test_request_turns_plan_has_no_window_operator(plan_of):
    assert "Window" not in plan_of("request_turns")


def test_downstream_filters_do_not_duplicate_json_parsing(spark, data_dir):
    clean_df = cleaning.clean_requests(tables.log_lines(spark, data_dir))
    plan = physical_plan(clean_df.where("cost_usd > 0 AND model <> ''"))
    assert plan.count("from_json") == plan.count("parseJson") == 1


def test_lake_sql_uses_partition_pruning(spark, lake):
    lake.clean.append(requests(spark, {}))
    result_df = run_sql(
        lake, f"SELECT * FROM clean_requests WHERE log_date = DATE '{DAY}'"
    )
    assert re.search(r"PartitionFilters: \[[^\]]*log_date", physical_plan(result_df))


def test_cleaning_codegen_stays_within_jit_method_size_limit(spark, data_dir, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        cleaning.validate_lines(tables.log_lines(spark, data_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_view_days_above_broadcast_limit_use_sort_merge_join(plan_of, monkeypatch):
    assert "BroadcastHashJoin [log_date" in plan_of("dashboard_view_kpis")
    monkeypatch.setattr(views, "MAX_BROADCAST_VIEW_DAYS", 10)
    assert "SortMergeJoin [log_date" in plan_of("dashboard_view_kpis")
