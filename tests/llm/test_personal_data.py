"""Tests for PII span detection and labeler accuracy. All names, numbers and keys are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.llm.personal_data import find_personal_data, fit_span_model, redact_spans
from spendlake.llm.queries import personal_data_spans
from spendlake.llm.span_labelers import find_certain_spans
from spendlake.llm.weak_supervision import (
    PRIOR,
    compute_soft_labels,
    estimate_accuracies,
)
from tests.comparing import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

PII_CASES = {
    "Write to jo.x@mail.example.org!": "Write to [EMAIL]!",
    "it is jo [at] example [dot] com now": "it is [EMAIL] now",
    "🙂 from 203.0.113.7 and 2001:db8:0:1:2:3:4:5": "🙂 from [IP] and [IP]",
    "pay 4111 1111 1111 1111 or 3782 822463 10005": "pay [CARD] or [CARD]",
    "on +1 (202) 555-0143, or call 202-555-0178": "on [PHONE], or call [PHONE]",
    "her SSN is 078-05-1120.": "her SSN is [NATIONAL_ID].",
    "to DE89 3704 0044 0532 0130 00 today": "to [IBAN] today",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "ask Maria Schmidt at 12 Example Street": "ask [NAME] at [ADDRESS]",
}
NON_PII_TEXTS = [
    "The Apache License, Version 2.0 of 2004-01-31 has 9 Numbered Sections.",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 closes order 1234567890123456",
    "It cost 1 250 000 at 10:30:15, see 999.1.2.3 or look at this.Then stop.",
]


def expected_rule_matches(text):
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        doubled = [2 * n - 9 * (n > 4) for n in get_digits(value)[-2::-2]]
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(get_digits(value)[::-2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redact_texts(docs, model):
    spans_df = find_personal_data(docs, model)
    return [
        text
        for _, text in collect_sorted_tuples(
            spans_df, "doc_id", redact_spans(F.col("text"), F.col("spans"))
        )
    ]


@given(
    st.lists(
        st.sampled_from([*"a_@.+- (é07", "256", "1.2.", "b@c.d", "4111", "1111" * 3])
    )
)
@settings(deadline=None, max_examples=500)
def test_rule_based_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span for _, span in find_certain_spans(pa.array([text]))
    ] == expected_rule_matches(text)


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert not list(
        find_certain_spans(pa.array(["a" * 10**6 + " @", "1" * 10**6 + ".2"]))
    )
    assert time.process_time() - start_time < 10


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < PRIOR, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(np.zeros(len(counts), int), patterns, counts)
    assert estimated[0] == pytest.approx(accuracies, abs=0.02)


def test_low_overlap_labeler_retains_weight_despite_rare_conflicts():
    kinds = np.zeros(2, int)
    votes = np.array([[0, 0, 0, 1, 0], [0, -1, 0, 1, 0]])
    accuracies = estimate_accuracies(kinds, votes, np.array([97_000, 3_000]))
    assert compute_soft_labels(accuracies, kinds, votes)[0] > 0.6


def test_redacts_pii_without_false_positives(spark):
    docs = documents(spark, enumerate([*PII_CASES, *NON_PII_TEXTS]))
    assert redact_texts(docs, fit_span_model(docs)) == [
        *PII_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_classifier_generalizes_beyond_labeler_coverage(spark, no_docs):
    train_docs = documents(
        spark, [(n, f"phone hotline 555 01{n:02} 77 daily") for n in range(50)]
    )
    unlabeled_docs = documents(spark, [(1, "the hotline 555 0199 11 daily")])
    assert redact_texts(unlabeled_docs, fit_span_model(no_docs)) == [
        "the hotline 555 0199 11 daily"
    ]
    assert redact_texts(unlabeled_docs, fit_span_model(train_docs)) == [
        "the hotline [PHONE] daily"
    ]


def test_corpus_spans_include_rule_matches_secrets_and_adjacent_cards(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(personal_data_spans(spark, data_dir))
    }
    for doc in read_table_rows(data_dir, "documents"):
        row, rule_matches = rows_by_id.pop(doc["doc_id"]), expected_rule_matches(
            doc["text"]
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in rule_matches]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in rule_matches)
        secrets = re.finditer(r"(?i)token\W+([0-9a-f]{40})", doc["text"])
        expected_spans += [
            f"secret:{match.start(1)}:{match.end(1)}" for match in secrets
        ]
        cards = re.finditer(r"\b[0-9]{16}\b", doc["text"])
        valid_card_spans = [
            card.span() for card in cards if expected_rule_matches(card[0])
        ]
        expected_spans += [f"card:{start}:{end}" for start, end in valid_card_spans]
        assert set(row["spans"].split(",")) - {""} == set(expected_spans)
    assert not rows_by_id


def test_edge_case_rows(spark, odd_docs):
    model = fit_span_model(odd_docs)
    spans_df = find_personal_data(odd_docs, model)
    assert spans_df.columns == odd_docs.columns
    assert collect_sorted_tuples(spans_df, "spans", "score") == [([], "extra")] * len(
        EDGE_CASE_ROWS
    )
    docs = documents(
        spark, enumerate([None, f"{LONG_TEXT} a@b.example", "+192.168.10.20 x"])
    )
    assert redact_texts(docs, model) == [None, f"{LONG_TEXT} [EMAIL]", "[PHONE] x"]


def test_empty_table(no_docs):
    assert redact_texts(no_docs, fit_span_model(no_docs)) == []
