"""Weighted shingling, probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_ROWS,
    list_sums,
    mix64,
    parent_indices,
)
from spendlake.llm.words import WHITE_SPACE, hash_shingles, hash_words, split_words

# Shingle hashes are truncated to reserve the high bits for the text's row index within a slice.
_HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()

Bag = tuple[np.ndarray, np.ndarray]


class Bags(NamedTuple):
    """Each text's distinct shingles in ascending order, with weights normalised to sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def split(self) -> list[Bag]:
        """Return one `(shingles, weights)` pair per text."""
        offsets = self.offsets.tolist()
        return [
            (self.shingles[a:b], self.weights[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]


def compute_weighted_shingles(texts: pa.Array, shingle_words: int) -> Bags:
    """Shingle one slice of texts, weighting a shingle that occurs `n` times by `1 + ln n`.

    Sublinear term frequency scaling keeps a heavily repeated line from dominating its text.
    """
    words, word_offsets = split_words(texts, WHITE_SPACE)
    shingles, offsets = hash_shingles(hash_words(words), word_offsets, shingle_words)
    keys = (
        parent_indices(offsets).view(np.uint64) << _HASH_BITS
        | shingles >> 64 - _HASH_BITS
    )
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
    offsets = np.searchsorted(run_starts, offsets)
    weights /= np.repeat(list_sums(weights, offsets), np.diff(offsets))
    return Bags(keys[run_starts] & 2**_HASH_BITS - 1, weights, offsets)


def compute_signatures(bags: Bags, registers: int) -> np.ndarray:
    """Return one signature per text. Registers match with probability equal to the similarity.

    Each shingle is a Poisson process whose rate is its weight. Each arrival is assigned to a random
    register, which keeps the earliest shingle. Sampling stops for a shingle once its arrival time
    exceeds that of every register of its text, usually after one or two arrivals.
    """
    num_texts = len(bags.offsets) - 1
    min_times = np.full(num_texts * registers, np.inf)
    signatures = np.zeros(num_texts * registers, np.uint64)
    text_idx = parent_indices(bags.offsets)
    shingles = bags.shingles
    inv_weights = 1 / bags.weights
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Short texts need many arrivals per shingle, so sample in increasingly large batches.
        arrivals = np.arange(
            num_draws, num_draws := num_draws + max(1, num_draws // 3), dtype=np.uint64
        )
        bits = mix64(shingles + (arrivals[:, None] + 1) * GOLDEN_RATIO_64)
        times = np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) * -inv_weights
        times[0] += last_times
        if len(times) > 1:
            np.cumsum(times, axis=0, out=times)
        slots = ((bits & 2**32 - 1) * registers >> 32).view(
            np.int64
        ) + text_idx * registers
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times)
        signatures[slots.ravel()[min_indices]] = shingles[min_indices % len(shingles)]

        stop_limits = min_times.reshape(num_texts, registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_limits[text_idx])
        text_idx = text_idx[active]
        shingles = shingles[active]
        inv_weights = inv_weights[active]
        last_times = times[-1][active]
    return signatures.reshape(num_texts, registers)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and return one hash per band."""
    num_texts, registers = signatures.shape
    register_hashes = mix64(
        signatures + np.arange(registers, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return register_hashes.reshape(num_texts, num_bands, -1).sum(axis=2).view(np.int64)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Return the exact similarity: the sum over shared `i` of `1 / sum_j max(x_j / x_i, y_j / y_i)`.

    Without repeated shingles, this equals the Jaccard similarity of the two sets.
    """
    right_indices = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
    is_shared = right[0][right_indices] == left[0]
    x = left[1][is_shared]
    y = right[1][right_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term up to index `i` and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = 1 - np.cumsum(x)
    y_prefix_sums = 1 - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
