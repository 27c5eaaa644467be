"""Tests for boilerplate removal by distinct site count, which is exact near the threshold."""

import re

from spendlake.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_frequent_lines,
)
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

CLEANED_COLUMNS = "doc_id", "text", "lines_removed"


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "Cookies\nmenu\n\nfirst\nmenu\nCookies", None, "a"),
        (2, "menu\nsecond\n\n  Cookies\r\n", None, "b"),
        (3, "Cookies\n", None, None),
        (4, "menu\ncookies", None, "a"),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=3)
    expected = [
        (1, "menu\n\nfirst\nmenu", 2),
        (2, "menu\nsecond\n\n", 1),
        (4, "menu\ncookies", 0),
    ]
    assert_same_rows(
        collect_sorted_tuples(cleaned_df, *CLEANED_COLUMNS), [*expected, (3, "", 1)]
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(cleaned_df))
    mirrors_preserved_df = remove_boilerplate(
        documents(spark, rows), min_sites=3, spare_mirrors=True
    )
    assert_same_rows(
        collect_sorted_tuples(mirrors_preserved_df, *CLEANED_COLUMNS),
        [*expected, (3, "Cookies\n", 0)],
    )


def test_counts_are_exact_near_threshold_with_low_precision_sketches(spark):
    site_counts = [3, *range(390, 411), 2000]
    texts = [
        "\n".join(f"on {n}" for n in site_counts if site < n) for site in range(2000)
    ]
    docs_df = documents(
        spark, [(site, text, None, str(site)) for site, text in enumerate(texts)]
    )
    result_df = find_frequent_lines(
        extract_line_occurrences(docs_df), min_sites=400, sketch_bits=6
    )
    *exact_counts, (estimate, is_exact) = collect_sorted_tuples(
        result_df, "sites", "is_exact"
    )
    assert exact_counts == [(site_count, True) for site_count in range(400, 411)]
    assert 1200 < estimate < 3000 and not is_exact


def test_handles_edge_case_rows(odd_docs):
    cleaned_df = remove_boilerplate(odd_docs, min_sites=3)
    assert cleaned_df.columns == odd_docs.columns
    boilerplate = EDGE_CASE_ROWS[0][1]
    expected = [
        (doc_id, "", 1) if text == boilerplate else (doc_id, text, 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual = collect_sorted_tuples(
        cleaned_df, *CLEANED_COLUMNS, "doc_key", "line_numbers"
    )
    assert_same_rows(actual, [(*row, "extra", "extra") for row in expected])


def test_handles_empty_table(no_docs):
    assert collect_sorted_tuples(remove_boilerplate(no_docs)) == []
