"""Tests that vectorized word splitting and hashing match per-text results."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm.arrays import iter_text_slices
from spendlake.llm.words import NOT_ALPHANUMERIC, hash_shingles, hash_words, split_words

TEXTS = st.lists(st.text("aAbÉ9 \n,\0日", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_regex(texts):
    words, offsets = split_words(pa.array(["skipped", *texts])[1:], NOT_ALPHANUMERIC)
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_shingles_are_equal(texts):
    words, offsets = split_words(pa.array(texts), NOT_ALPHANUMERIC)
    hashes, _ = hash_shingles(hash_words(words), offsets, 2)
    tokenized = [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    shingles = [
        tuple(tokens[i : i + 2])
        for tokens in tokenized
        for i in range(max(len(tokens) - 1, 1))
    ]
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert len(set(hash_words(pa.array([*words, b"a", b"a\0"])))) == 102


def test_slices_batches_by_size_without_dropping_rows():
    batch = pa.record_batch({"text": ["aa", "bb", "cccccccc", "", "d"]})
    slices = [
        part["text"].to_pylist()
        for part in iter_text_slices([batch[:0], batch], max_bytes=4)
    ]
    assert slices == [["aa", "bb"], ["cccccccc"], ["", "d"]]
