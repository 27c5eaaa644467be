"""Tests that queries with exact results match their reference SQL, including on edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlake.llm import queries
from spendlake.llm.sql import load_sql
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [dict(zip(docs.schema.names, row)) for row in EDGE_CASE_ROWS], docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, edge_cases]), input_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/benchmark.parquet"), input_dir / "benchmark.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.duplicate_owners,
        queries.benchmark_overlap,
        queries.texts_without_boilerplate,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    columns, expected = run_sql(folder, load_sql(query.__name__))
    result = query(spark, folder)
    assert result.columns == columns
    assert_same_rows(collect_sorted_tuples(result), expected)
