"""Tests that every query with a single correct result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spendlake.plans import has_reference_sql, named_queries, load_reference_sql
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.settings import force_group_splitting

QUERIES = {
    name: query for name, query in named_queries().items() if has_reference_sql(name)
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(request, spark, folder):
    """Yield futures for the selected queries, run concurrently as one alone leaves cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted_tuples(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with force_group_splitting(spark):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(folder, answers, name):
    expected_columns, expected_rows = run_sql(folder, load_reference_sql(name))
    columns, rows = answers[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
