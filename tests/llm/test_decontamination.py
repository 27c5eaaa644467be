"""Tests that the filtered contamination join matches a brute-force sliding-window search."""

import random

import pytest

from spendlake.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows, collect_sorted_tuples, values
from tests.llm.corpora import LONG_TEXT, documents, random_words, table

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, window_words):
    rows = []
    for doc_id, text in enumerate(texts):
        words = text.split()
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in enumerate(map(str.split, items)):
            length = min(window_words, len(item_words))
            windows = [
                item_words[i : i + length]
                for i in range(len(item_words) - length + 1)
                if item_words
            ]
            for start in range(len(words)):
                if words[start : start + length] in windows:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(str(item_id))
        rows.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids))
        )
    return rows


@pytest.mark.parametrize("filter_bits", [64, 2**20])
def test_matches_brute_force_on_repetitive_texts(spark, filter_bits):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("aabbcd", k=rng.randint(0, 30))) for _ in range(150)]
    items = [
        " ".join(rng.choices("abc", k=length)) for length in (0, 4, 5, 6, 7, *[20] * 7)
    ]
    items += ["d d", "e"]
    texts += ["e", "a e b"]
    docs_df = documents(spark, enumerate(texts))
    items_df = table(spark, ITEMS_SCHEMA, enumerate(items))
    result_df = find_contamination(
        docs_df, items_df, window_words=6, filter_bits=filter_bits
    )
    assert collect_sorted_tuples(result_df) == brute_force_contamination(
        texts, items, 6
    )


def test_keeps_truncated_match_and_drops_word_substitution_at_lower_containment(spark):
    words = random_words(10, seed=1)
    texts = [
        ", ".join(words).upper(),
        " ".join(words[:9]),
        " ".join([*words[:4], "x", *words[5:]]),
    ]
    docs_df = documents(spark, enumerate(texts))
    items_df = table(spark, ITEMS_SCHEMA, [(7, " ".join(words))])
    assert values(drop_contaminated(docs_df, items_df), "doc_id") == [1, 2]
    assert values(drop_contaminated(docs_df, items_df, containment=0.6), "doc_id") == [
        1
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-10:])
    rows = [
        (1, "few words"),
        (1, "few words"),
        (None, "an ID"),
        (2, None),
        (3, "?!"),
        (4, suffix),
    ]
    items_df = table(spark, ITEMS_SCHEMA, rows).selectExpr(
        "*", "0 AS words", "0 AS doc_id"
    )
    contaminated_rows = [(doc_id, 6, [2, 3], ["1"]) for doc_id in (1, 1, 2, None)]
    contaminated_rows += [
        (None, 7, [5, 6], []),
        (6, 330_000, list(range(329_990, 330_000)), ["4"]),
    ]
    clean_rows = [(1, 6, [], []), *((doc_id, 0, [], []) for doc_id in (3, 4, 5, None))]
    assert_same_rows(
        collect_sorted_tuples(find_contamination(odd_docs, items_df)),
        contaminated_rows + clean_rows,
    )
    clean_df = drop_contaminated(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns and values(clean_df, "doc_id") == [
        1,
        3,
        4,
        5,
        None,
    ]


def test_handles_empty_tables(spark, no_docs):
    assert (
        collect_sorted_tuples(
            find_contamination(no_docs, table(spark, ITEMS_SCHEMA, [(1, "a b")]))
        )
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, 2, [], [])]
