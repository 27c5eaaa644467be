"""Tests for the Patricia trie and canonical document selection in exact deduplication."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.llm.exact_dedup import find_exact_duplicates
from spendlake.llm.patricia import PatriciaTrie
from spendlake.llm.words import WHITE_SPACE
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import documents

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
KEYS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"c" * 70]), max_size=4).map(
    b"".join
)


@given(st.lists(KEYS))
@settings(deadline=None)
def test_trie_stores_smallest_id_and_count_per_key(keys):
    trie = PatriciaTrie()
    for index, key in reversed(list(enumerate(keys))):
        trie.insert(key, (index,))
    actual = sorted((node.key, node.smallest, node.count) for node in trie.drain())
    assert actual == sorted(
        (key, (keys.index(key),), count) for key, count in Counter(keys).items()
    )
    assert trie.held_bytes == 0 and not list(trie.drain())


def test_prefers_rank_over_id_and_ignores_only_specified_characters(spark):
    texts = ["ab c", "a b c", "a\tb\nc", "abc ", "ABC"]
    docs_df = documents(spark, enumerate(texts))
    result_df = find_exact_duplicates(
        docs_df, ignore=WHITE_SPACE, rank=-F.length("text")
    )
    assert collect_sorted_tuples(result_df, *DEDUP_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]


def test_spilling_and_key_skew_do_not_affect_results(spark):
    texts = ["hot" if index % 3 == 0 else f"text {index % 100}" for index in range(900)]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)).repartition(3), trie_bytes=2000
    )
    keep_ids = [texts.index(text) for text in texts]
    expected = [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert collect_sorted_tuples(result_df, *DEDUP_COLUMNS) == expected


def test_handles_edge_case_rows(odd_docs):
    duplicate_rows = [
        (1, 1, 4, True),
        (1, 1, 4, False),
        (2, 1, 4, False),
        (None, 1, 4, False),
    ]
    empty_text_rows = [(3, 3, 3, True), (4, 3, 3, False), (None, 3, 3, False)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (1, None, 5, 6)]
    assert_same_rows(
        collect_sorted_tuples(find_exact_duplicates(odd_docs), *DEDUP_COLUMNS),
        duplicate_rows + empty_text_rows + unique_rows,
    )


def test_handles_empty_table(no_docs):
    assert collect_sorted_tuples(find_exact_duplicates(no_docs)) == []
