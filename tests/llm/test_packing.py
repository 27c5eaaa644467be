"""Tests for bin-packing local search and lossless packing of document tokens into sequences."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm.bin_search import best_fit_decreasing, improve_packing
from spendlake.llm.packing import (
    pack_pieces,
    tokenize_into_pieces,
    build_token_sequences,
)
from spendlake.llm.queries import packing_plan
from spendlake.sources.scratch import materialize
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, table


def validate_and_count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def expected_pieces(doc_id, token_ids, capacity=1024):
    token_ids = np.array([*token_ids, 2], "<u4")
    boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [
        (doc_id, piece, a, b - a, zlib.crc32(token_ids[a:b])) for piece, (a, b) in spans
    ]


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    initial_bins = best_fit_decreasing(sizes, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, sizes, 10))) == (3, 2)


@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
@settings(deadline=None, max_examples=300)
def test_local_search_preserves_items_and_reaches_local_optimum(sizes, from_best_fit):
    initial_bins = (
        best_fit_decreasing(sizes, 30)
        if from_best_fit
        else [[n] for n in range(len(sizes))]
    )
    bins = improve_packing(initial_bins, sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert len(bins) <= len(initial_bins) and all(
        sum(item_sizes) <= 30 for item_sizes in sizes_by_bin
    )
    for source, target in permutations(
        [item_sizes for item_sizes in sizes_by_bin if sum(item_sizes) < 30], 2
    ):
        for num_added, num_removed in (1, 0), (1, 1), (2, 1), (1, 2):
            for added in combinations(source, num_added):
                for removed in combinations(target, num_removed):
                    target_load = sum(target) + sum(added) - sum(removed)
                    assert not max(sum(source), sum(target)) < target_load <= 30


def test_small_shards_pack_efficiently_and_preserve_extra_columns(spark):
    lengths = random.Random(3).choices(range(20, 51), k=3000)
    rows = [(length, item_id, "old", "old") for item_id, length in enumerate(lengths)]
    pieces_df = table(
        spark, "length bigint, item bigint, offset string, size string", rows
    )
    packed = collect_dicts(pack_pieces(pieces_df, capacity=100, pieces_per_shard=150))
    actual = sorted((piece["item"], piece["length"], piece["size"]) for piece in packed)
    assert actual == [
        (item_id, length, "old") for item_id, length in enumerate(lengths)
    ]
    assert validate_and_count_sequences(packed, 100) < 0.97 * len(
        best_fit_decreasing(lengths, 100)
    )


def test_document_tokens_round_trip_through_sequences(spark, ids_of):
    texts = {n: random_text(n, seed=n) for n in range(12)}
    docs = documents(spark, texts.items()).coalesce(1)
    packed_df = materialize(
        pack_pieces(tokenize_into_pieces(docs, capacity=16), capacity=16)
    )
    sequences = dict(
        collect_sorted_tuples(build_token_sequences(packed_df), "sequence_id", "ids")
    )
    reconstructed = defaultdict(list)
    placements = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        reconstructed[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    assert reconstructed == {n: [*ids_of(text), 2] for n, text in texts.items()}


def test_corpus_packing_plan_is_complete_and_near_lower_bound(spark, data_dir, ids_of):
    plan = collect_dicts(packing_plan(spark, data_dir))
    docs = read_table_rows(data_dir, "documents")
    expected = [
        p for doc in docs for p in expected_pieces(doc["doc_id"], ids_of(doc["text"]))
    ]
    assert_same_rows([tuple(piece.values())[:5] for piece in plan], expected)
    assert validate_and_count_sequences(plan, 1024) <= 1.005 * ceil(
        sum(p["length"] for p in plan) / 1024
    )


def test_edge_case_rows(odd_docs, ids_of):
    packed = collect_dicts(pack_pieces(tokenize_into_pieces(odd_docs)))
    actual = [
        (*tuple(piece.values())[:4], zlib.crc32(piece["ids"])) for piece in packed
    ]
    expected = [
        piece
        for n, text, *_ in EDGE_CASE_ROWS
        for piece in expected_pieces(n, ids_of(text))
    ]
    assert_same_rows(actual, expected)
    assert validate_and_count_sequences(packed, 1024) == ceil(
        sum(piece["length"] for piece in packed) / 1024
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_pieces(table(spark, "length bigint", [(length,)]), capacity=10)


def test_empty_table(no_docs):
    assert (
        collect_sorted_tuples(
            build_token_sequences(pack_pieces(tokenize_into_pieces(no_docs)))
        )
        == []
    )
