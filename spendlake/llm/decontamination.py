"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of ten words, represented as sets of positional
shingles. A document span that is missing at most `m` of a window's shingles must contain one of any
`m + 1`, so only the `m + 1` rarest in the corpus (the window's prefix) are joined. Common phrases
therefore generate no candidates. Each match determines the window's alignment, which is checked
against the document bounds and then verified on the actual words.

Neither side is collected or broadcast. Tasks receive fixed-size bitmap filters, which prune nearly
all corpus shingles before the shuffles without affecting the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
)
from spendlake.llm.frames import (
    document_key,
    prepare_for_python_stage,
    sanitized_text,
    exclude_documents,
)
from spendlake.llm.words import NOT_ALPHANUMERIC, hash_shingles, hash_words, split_words
from spendlake.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS = 2**24

_SLICE_BYTES = 2**19
_WINDOW_SCHEMA = "item_id string, words array<binary>, shingles array<bigint>"
# Rows with a `shingle` are candidate match positions; rows without one represent whole documents.
_PROBE_SCHEMA = (
    "doc_key struct<doc_id bigint, text_hash bigint>, n_words bigint, shingle bigint, "
    "position bigint, context_start bigint, context array<binary>"
)


class _ShingleFilter(NamedTuple):
    """Single-hash Bloom filter for shingles whose lengths in words are listed in `sizes`."""

    sizes: list[int]
    bits: np.ndarray

    def passes(self, shingles: np.ndarray) -> np.ndarray:
        blocks = self.bits[((shingles >> 6) & len(self.bits) - 1).view(np.int64)]
        return (blocks >> (shingles & 63) & 1).astype(bool)


def find_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_words`, matched positions (`hit_words`) and `item_ids` for each row.

    `items` has `item_id` and `text`. Text is split on non-alphanumeric ASCII characters, and A-Z is
    lowercased. A word is a hit if it falls within any occurrence of a window. Both arrays are
    sorted, with ids compared as strings. The options are:

    - `window_words`: the window length. A shorter item with at least one word is a single window.
    - `containment`: the fraction of a window's shingles that must match by position. The default
      of 1 requires an exact match; lower values also find passages with substituted words.
    - `shingle_words` and `filter_bits` (a power of two): do not affect results at containment 1.

    Null text has no words, and long texts are searched in full. Rows with null or duplicate ids are
    each evaluated on their own text. Duplicate items count once, and items with a null id produce
    hits but are omitted from `item_ids`. Other columns are ignored. Empty `items` produces no hits,
    and empty `docs` produces no rows.
    """
    doc_lengths, hits = _find_hits(docs, items, **options)
    return doc_lengths.join(hits, "doc_key", "left").select(
        "doc_key.doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows for which `find_contamination` finds no hits, preserving all columns."""
    _, hits = _find_hits(docs, items, **options)
    return exclude_documents(docs, hits)


def _find_hits(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    filter_bits: int = FILTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `doc_key` and `n_words` for every row, and hits per matched key."""
    if not 0 < containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "containment must be a share above 0, and a shingle must fit in a window"
        )
    item_texts = items.select(items["item_id"].cast("string"), sanitized_text(items))
    windows = materialize(
        prepare_for_python_stage(item_texts).mapInArrow(
            partial(_extract_windows, window_words, shingle_words), _WINDOW_SCHEMA
        )
    )
    window_shingles = windows.select(
        "words", F.posexplode("shingles").alias("place", "shingle")
    )
    shingle_size = F.least(F.array_size("words"), F.lit(shingle_words))
    sizes = [size for (size,) in windows.select(shingle_size).distinct().collect()]

    texts = prepare_for_python_stage(
        docs.select(document_key(docs).alias("doc_key"), sanitized_text(docs))
    )
    count_fn = partial(
        _count_shingles, _build_shingle_filter(window_shingles, sizes, filter_bits)
    )
    frequencies = (
        texts.select("text")
        .mapInArrow(count_fn, "shingle bigint, frequency bigint")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    prefixes = materialize(
        _select_prefix_shingles(
            window_shingles.join(frequencies, "shingle", "left"), containment
        )
    )
    probe_fn = partial(
        _extract_probes,
        _build_shingle_filter(prefixes, sizes, filter_bits),
        window_words,
    )
    probes = materialize(texts.mapInArrow(probe_fn, _PROBE_SCHEMA))

    start = F.col("position") - F.col("place")
    length = F.array_size("words")
    context_offset = (start - F.col("context_start")).cast("int")
    matched_positions = F.filter(
        F.sequence(F.lit(1), length - shingle_size + 1),
        lambda pos: (
            F.slice("words", pos, shingle_size)
            == F.slice("context", context_offset + pos, shingle_size)
        ),
    )
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    occurrences = probes.join(prefixes, "shingle").filter(
        F.when(in_bounds, F.array_size(matched_positions) >= F.col("needed"))
    )
    hits = materialize(
        occurrences.join(windows.select("words", "item_id").distinct(), "words")
        .withColumn("word", F.explode(F.sequence(start, start + length - 1)))
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return probes.filter("shingle IS NULL").select("doc_key", "n_words"), hits


def _select_prefix_shingles(
    window_shingles: DataFrame, containment: float
) -> DataFrame:
    """Return each distinct window's rarest shingles and its required match count (`needed`)."""
    entry = F.struct(F.coalesce("frequency", F.lit(0)), "shingle", "place")
    rarest_first = F.sort_array(F.collect_set(entry)).alias("members")
    size = F.array_size("members")
    min_matches = F.ceil(size * containment - 1e-9).cast("int")
    prefix = F.explode(F.slice("members", 1, size - min_matches + 1))
    return (
        window_shingles.groupBy("words")
        .agg(rarest_first)
        .select("words", min_matches.alias("needed"), prefix.alias("member"))
        .select("words", "needed", "member.shingle", "member.place")
    )


def _build_shingle_filter(
    shingles: DataFrame, sizes: list[int], filter_bits: int
) -> _ShingleFilter:
    bits = np.zeros(filter_bits // 64, np.uint64)
    block_index = F.shiftright("shingle", 6).bitwiseAND(len(bits) - 1)
    blocks = (
        shingles.groupBy(block_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .toArrow()
    )
    bits[blocks[0].to_numpy()] = blocks[1].to_numpy().view(np.uint64)
    return _ShingleFilter(sizes, bits)


def _extract_windows(
    window_words: int, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        words, offsets = split_words(batch["text"], NOT_ALPHANUMERIC)
        shingles, shingle_offsets = hash_shingles(
            hash_words(words), offsets, shingle_words
        )
        lengths = np.diff(offsets)
        n_windows = np.maximum(lengths - window_words + 1, lengths > 0)
        item_indices = parent_indices(lengths_to_offsets(n_windows))
        starts = concat_ranges(0, n_windows)
        n_words = np.minimum(lengths[item_indices], window_words)
        n_shingles = np.maximum(n_words - shingle_words + 1, 1)
        window_shingles = shingles[
            concat_ranges(shingle_offsets[item_indices] + starts, n_shingles)
        ].view(np.int64)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_indices),
                "words": _slice_words(words, offsets[item_indices] + starts, n_words),
                "shingles": to_list_array(
                    window_shingles, lengths_to_offsets(n_shingles)
                ),
            }
        )


def _count_shingles(
    wanted: _ShingleFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        for shingles, _, _ in _filter_shingles(
            wanted, *split_words(batch["text"], NOT_ALPHANUMERIC)
        ):
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "frequency": counts})


def _extract_probes(
    wanted: _ShingleFilter, window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        words, offsets = split_words(batch["text"], NOT_ALPHANUMERIC)
        lengths = np.diff(offsets)
        nulls = pa.nulls(batch.num_rows, pa.int64())
        yield pa.record_batch(
            {"doc_key": batch["doc_key"], "n_words": lengths}
            | dict.fromkeys(["shingle", "position", "context_start"], nulls)
            | {"context": pa.nulls(batch.num_rows, pa.list_(pa.binary()))}
        )
        for shingles, doc_indices, positions in _filter_shingles(
            wanted, words, offsets
        ):
            starts = np.maximum(positions - window_words + 1, 0)
            ends = np.minimum(positions + window_words, lengths[doc_indices])
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(doc_indices),
                    "n_words": lengths[doc_indices],
                    "shingle": shingles,
                    "position": positions,
                    "context_start": starts,
                    "context": _slice_words(
                        words, offsets[doc_indices] + starts, ends - starts
                    ),
                }
            )


def _filter_shingles(
    wanted: _ShingleFilter, words: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingles of each size that pass the filter, with document indices and positions."""
    word_hashes = hash_words(words)
    for size in wanted.sizes:
        shingles, shingle_offsets = hash_shingles(word_hashes, offsets, size)
        match_indices = np.flatnonzero(wanted.passes(shingles))
        if len(match_indices):
            doc_indices = np.searchsorted(shingle_offsets, match_indices, "right") - 1
            yield shingles[match_indices].view(
                np.int64
            ), doc_indices, match_indices - shingle_offsets[doc_indices]


def _slice_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_list_array(
        words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
