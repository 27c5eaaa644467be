"""Tests that segment- and tree-based token counts match full-text tokenization."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.llm.token_counts import apply_edits, index_tokens
from spendlake.llm.tokenizing import SegmentEncoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# Fragments that exercise edge cases in pre-tokenization boundaries.
FRAGMENTS = [*" " * 6, *"\n\n\t\r\x1c\x85  　a7.é日🙂'<", "the", "'ll", "<|endoftext|>"]
EDITS_SCHEMA = (
    "doc_id bigint, edits array<struct<start bigint, end bigint, replacement string>>"
)


@pytest.fixture(scope="module")
def encoder():
    return SegmentEncoder(resolve_tokenizer_path())


def join_and_apply_edits(spark, indexed_df, edits):
    edits_df = spark.createDataFrame(list(edits.items()), EDITS_SCHEMA)
    return apply_edits(indexed_df.join(edits_df, "doc_id", "left"), F.col("edits"))


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
@example(["a\n\n", "b"])
@settings(deadline=None, max_examples=500)
def test_segment_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    offsets = encoded.token_offsets[encoded.first_segments]
    assert [encoded.ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        SegmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_stay_exact_across_multiple_edit_rounds(spark, ids_of, tmp_path):
    rng = random.Random(1)

    def sample_text(*counts):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(counts)))

    texts = {doc_id: sample_text(0, 5, 300, 1500) for doc_id in range(200)}
    indexed_df = index_tokens(documents(spark, texts.items()).coalesce(2))
    for edit_round in range(3):
        edits = {}
        for doc_id, text in texts.items():
            starts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 8)))
            ends = [
                min(start + rng.choice((0, 1, 2, 400)), limit)
                for start, limit in zip(starts, [*starts[1:], len(text)])
            ]
            edits[doc_id] = [
                (a, b, sample_text(0, 1, 1, 2, 2, 500)) for a, b in zip(starts, ends)
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
        join_and_apply_edits(spark, indexed_df, edits).write.parquet(
            str(tmp_path / str(edit_round))
        )
        indexed_df = spark.read.parquet(str(tmp_path / str(edit_round)))
        expected = [(doc_id, text, len(ids_of(text))) for doc_id, text in texts.items()]
        assert (
            collect_sorted_tuples(indexed_df, "doc_id", "text", "n_tokens") == expected
        )


def test_small_edit_reencodes_few_characters(spark):
    indexed_df = index_tokens(documents(spark, [(1, random_text(20_000, seed=2))]))
    (row,) = collect_dicts(
        join_and_apply_edits(spark, indexed_df, {1: [(70_000, 70_003, "new")]})
    )
    assert 0 < row["reencoded_chars"] < 400


def test_edge_case_edits(spark, ids_of):
    cases = {
        0: (None, "one two", 0),
        1: ([None, (None, 2, "x"), (1, None, "x")], "one two", 0),
        2: ([(-5, 3, None), (99, 200, "!")], " two!", 2),
        3: ([(4, 4, "b"), (4, 4, "a"), (5, 0, "-")], "one bat-wo", 3),
        4: ([(2, 5, "late"), (0, 3, "1")], "1 two", 1),
    }
    indexed_df = index_tokens(
        documents(spark, [(doc_id, "one two") for doc_id in cases]).coalesce(1)
    )
    edited_df = join_and_apply_edits(
        spark, indexed_df, {doc_id: case[0] for doc_id, case in cases.items()}
    )
    expected = [
        (n, text, applied, len(ids_of(text))) for n, (_, text, applied) in cases.items()
    ]
    assert (
        collect_sorted_tuples(edited_df, "doc_id", "text", "edits_applied", "n_tokens")
        == expected
    )


def test_edge_case_rows(odd_docs, ids_of):
    prefix_edits = F.expr("array(struct(0 AS start, 0 AS end, 'So: ' AS replacement))")
    prefixed_df = apply_edits(index_tokens(odd_docs), prefix_edits)
    actual = collect_sorted_tuples(prefixed_df, "doc_id", "tokens_before", "n_tokens")
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows(
        actual, [(n, len(ids_of(t)), len(ids_of(f"So: {t}"))) for n, t in texts]
    )


def test_empty_table(spark, no_docs):
    assert (
        collect_sorted_tuples(join_and_apply_edits(spark, index_tokens(no_docs), {}))
        == []
    )
