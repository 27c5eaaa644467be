"""Tests for language identification: held-out accuracy, calibration and rejection."""

import zlib
from statistics import mean

import pyarrow as pa
import pytest

from spendlake.llm import tables
from spendlake.llm.language_id import fit_language_identifier, identify_languages
from spendlake.llm.queries import predicted_languages
from tests.comparing import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"one": "aeklmn", "two": "iourst", "three": "αβγδεζ"}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["one"] * 200 + ["two"] * 20 + ["three"] * 5
    rows = [
        (doc_id, random_text(80, doc_id, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return fit_language_identifier(documents(spark, rows), sample_documents=90)


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    predictions = collect_dicts(predicted_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        mean(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out) > 0.99
    )
    assert mean(row["rejected"] for row in held_out) < 0.01


def test_single_word_scores_are_calibrated(spark, data_dir):
    classifier = fit_language_identifier(
        tables.documents(spark, data_dir).filter("doc_id % 2 = 0")
    )
    held_out = [
        doc for doc in read_table_rows(data_dir, "documents") if doc["doc_id"] % 2
    ]
    labeled_words = [
        (w, doc["lang"])
        for doc in held_out
        for w in doc["text"].split()[:20]
        if w.isalpha()
    ]
    probabilities = classifier.probabilities(
        pa.array([word for word, _ in labeled_words])
    )
    is_correct = probabilities.argmax(axis=1) == [
        classifier.labels.index(lang) for _, lang in labeled_words
    ]
    scores = probabilities.max(axis=1)
    assert abs(scores.mean() - is_correct.mean()) < 0.08
    assert (
        is_correct[scores < 0.6].mean() < 0.7 < 0.85 < is_correct[scores >= 0.6].mean()
    )


def test_classifies_full_text_and_rejects_unknown_languages(spark, model):
    texts = [
        random_text(30, "a", ALPHABETS["three"]).upper(),
        random_text(3000, "b", ALPHABETS["one"])
        + " "
        + random_text(30_000, "c", ALPHABETS["two"]),
        random_text(30, "d", "жзилмп"),
        "123 !? €",
    ]
    result_df = identify_languages(documents(spark, enumerate(texts)), model)
    predictions = collect_sorted_tuples(result_df, "doc_id", "rejected", "lang_pred")
    assert predictions[:2] == [(0, False, "three"), (1, False, "two")]
    assert predictions[2][:2] == (2, True) and predictions[2][2] in ALPHABETS
    assert predictions[3] == (3, True, "und")


def test_handles_edge_case_rows(odd_docs):
    result_df = identify_languages(odd_docs, fit_language_identifier(odd_docs))
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    predictions = collect_dicts(result_df)
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        assert row["row"] == row["new"] == "extra"
        if (row["text"] or "").strip():
            assert row["lang_pred"] in ("de", "en") and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_handles_empty_table(spark, no_docs, model):
    assert collect_sorted_tuples(identify_languages(no_docs, model)) == []
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    result_df = identify_languages(docs_df, fit_language_identifier(no_docs))
    assert collect_sorted_tuples(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]
