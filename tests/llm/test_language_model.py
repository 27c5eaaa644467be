"""Tests for exact token counts, probability normalization and held-out likelihood gain."""

import zlib
from collections import Counter
from itertools import product
from math import log10
from string import ascii_lowercase, digits, punctuation

import pytest

from spendlake.llm.language_model import fit_language_model, score_texts
from spendlake.llm.queries import text_likelihoods
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words

BASE_SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected_base_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text, *_ in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(n > 0 for n in token_counts),
            sum(log10((n + 1) / smoothed_total) for n in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    ]


def test_counts_are_exact_and_context_improves_held_out_likelihood(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    training_texts = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    actual = collect_dicts(text_likelihoods(spark, data_dir))
    assert_same_rows(
        [tuple(map(r.get, BASE_SCORE_COLUMNS)) for r in actual],
        expected_base_scores(rows, training_texts.values()),
    )
    train_tokens = sum(len(tokens(text)) for text in training_texts.values())
    assert {row["train_tokens"] for row in actual} == {train_tokens}
    assert all(
        row["held_out"] == (row["doc_id"] not in training_texts) for row in actual
    )

    held_out = [row for row in actual if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.2


def test_learns_word_order(spark):
    sentence = "a b c d e f g h"
    model = fit_language_model(
        documents(spark, [(n, sentence) for n in range(400)]).coalesce(2)
    )
    scores_df = score_texts(
        documents(spark, [(1, sentence), (2, sentence[::-1])]), model
    )
    (_, base_score, forward_score), (_, reversed_base_score, reversed_score) = (
        collect_sorted_tuples(scores_df, "doc_id", "base_score", "score")
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and reversed_score < base_score < forward_score - 3
    )


def test_common_word_limit_does_not_affect_scores(spark):
    vocabulary = random_words(900, seed=1)
    rows = [(n, " ".join(vocabulary[: 30 * n])) for n in range(31)]
    docs_df = documents(spark, rows).coalesce(1)
    low_limit_rows, high_limit_rows = (
        collect_sorted_tuples(score_texts(docs_df, fit_language_model(docs_df, limit)))
        for limit in (1, 5000)
    )
    assert_same_rows(low_limit_rows, high_limit_rows)
    assert_same_rows(
        [row[:4] for row in low_limit_rows],
        expected_base_scores(rows, [text for _, text in rows]),
    )


def test_next_token_probabilities_sum_to_one(spark):
    two_char_words = map(
        "".join, product(ascii_lowercase + digits + punctuation, repeat=2)
    )
    vocabulary = list(two_char_words)
    docs_df = documents(
        spark, [(n, " ".join(vocabulary[:: n + 1])) for n in range(20)]
    ).coalesce(2)
    model = fit_language_model(docs_df)
    # With identical context vectors, a text's probability is the product of its token probabilities.
    model.vectors[:2] = model.vectors[:2, -1:]
    texts_df = documents(spark, enumerate(["", *vocabulary])).coalesce(2)
    eos_prob, *word_probs = (
        10**score
        for _, score in collect_sorted_tuples(
            score_texts(texts_df, model), "doc_id", "score"
        )
    )
    oov_prob = 1 - eos_prob - sum(word_probs) / eos_prob
    assert 0 < oov_prob < 0.02


def test_handles_edge_case_rows(odd_docs):
    actual = collect_sorted_tuples(score_texts(odd_docs, fit_language_model(odd_docs)))
    assert_same_rows(
        [row[:4] for row in actual],
        expected_base_scores(EDGE_CASE_ROWS, [r[1] for r in EDGE_CASE_ROWS]),
    )
    assert all(-10 * n_tokens < score < 0 for _, n_tokens, _, _, score in actual)


def test_handles_empty_table(spark, no_docs):
    model = fit_language_model(no_docs)
    assert collect_sorted_tuples(score_texts(no_docs, model)) == []
    ((*base_values, score),) = collect_sorted_tuples(
        score_texts(documents(spark, [(1, "new words")]), model)
    )
    assert base_values == [1, 3, 0, 0.0] and -10 < score < 0
