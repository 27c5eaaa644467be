"""Vectorized word splitting, hashing and shingling for batches of texts."""

import numpy as np
import pyarrow as pa

from spendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

# Sets of word separator bytes. All are ASCII, so multi-byte characters are never split.
WHITE_SPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())

_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, returning a flat array and per-text offsets."""
    data, offsets = get_string_buffers(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(raw)]
    is_start[text_starts] = in_word[text_starts]

    word_bytes = raw.translate(_LOWER_CASE, separators)
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, processing it in 8-byte chunks."""
    data, offsets = get_string_buffers(words)
    windows = sliding_uint64_windows(data)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, extra_chunks)
    pos = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        windows[starts[word_idx] + pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - pos, 8)]
    )
    hashes[long_idx] += list_sums(
        mix64(mix64(chunks) + pos.astype(np.uint64)), lengths_to_offsets(extra_chunks)
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `size`-word shingle, in order, with per-text offsets.

    A text with fewer words, including an empty one, yields one shingle, zero-padded to `size`.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes

    rolling_hashes = padded[size - 1 : -1].copy()
    for step in reversed(range(size - 1)):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - size]
    counts = np.maximum(lengths - size + 1, 1)
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )
