"""Exact incremental token counts, with an update cost that scales with edit size, not text size.

`index_tokens` encodes each document once and stores a segment tree of its pre-tokens alongside it.
`apply_edits` uses the tree to find the leaves affected by an edit, including the context that
determines their pre-token boundaries, re-encodes only those, and updates their ancestor sums. The
result can be stored and edited again. Neither step shuffles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    iter_text_slices,
)
from spendlake.llm.frames import document_id, prepare_for_python_stage, sanitized_text
from spendlake.llm.segment_tree import TokenTree
from spendlake.llm.tokenizing import (
    BOUNDARY_CHARS,
    SegmentEncoder,
    resolve_tokenizer_path,
)

SEGMENTS_PER_LEAF = 16

_TREE_SCHEMA = "n_tokens bigint, char_sums array<int>, token_sums array<int>"
_INDEXED_SCHEMA = f"doc_id bigint, text string, {_TREE_SCHEMA}"
_EDITED_SCHEMA = f"{_INDEXED_SCHEMA}, tokens_before bigint, edits_applied bigint, reencoded_chars bigint"

Leaves = tuple[list[int], list[int]]


def index_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `text`, `n_tokens` and tree (`char_sums`, `token_sums`).

    `tokenizer` is the path to a byte-level BPE file, which must exist on every executor. Null text
    becomes an empty string with no tokens, and long texts are not truncated. Null and duplicate
    ids pass through, other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_for_python_stage(
        docs.select(document_id(docs), sanitized_text(docs))
    )
    return texts.mapInArrow(
        partial(_index_partition, resolve_tokenizer_path(tokenizer)), _INDEXED_SCHEMA
    )


def apply_edits(
    indexed_df: DataFrame, edits: Column, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to indexed rows, adding `tokens_before`, `edits_applied` and `reencoded_chars`.

    `edits` is an array of (`start`, `end`, `replacement`) structs. Offsets are code points in the
    original text, with `end` exclusive. Edits are applied in offset order; insertions at the same
    offset keep their input order. Offsets are clamped to the text, and an end before the start is
    treated as an insertion. Edits that have a null start or end, or overlap an earlier edit, are
    skipped. A null replacement deletes the range, and a null array is a no-op. Other columns are
    ignored.
    """
    replacements = F.transform(
        edits,
        lambda edit: F.struct(
            edit["start"].cast("bigint").alias("start"),
            edit["end"].cast("bigint").alias("end"),
            F.make_valid_utf8(F.coalesce(edit["replacement"], F.lit(""))).alias(
                "replacement"
            ),
        ),
    )
    df = indexed_df.select(
        "doc_id", "text", "char_sums", "token_sums", replacements.alias("edits")
    )
    return prepare_for_python_stage(df).mapInArrow(
        partial(_edit_partition, resolve_tokenizer_path(tokenizer)), _EDITED_SCHEMA
    )


@dataclass
class _EditRegion:
    """A range of adjacent leaves, the text span they cover, and the edits within it."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _index_partition(
    tokenizer: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SegmentEncoder(tokenizer)
    for batch in iter_text_slices(batches):
        leaves = _encode_leaves(encoder, batch["text"], SEGMENTS_PER_LEAF)
        trees = [TokenTree.from_leaves(*doc_leaves) for doc_leaves in leaves]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": batch["text"]}
            | _trees_to_columns(trees)
        )


def _edit_partition(
    tokenizer: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SegmentEncoder(tokenizer)
    for batch in iter_text_slices(batches):
        texts = batch["text"].to_pylist()
        sums = _to_int_lists(batch["char_sums"]), _to_int_lists(batch["token_sums"])
        trees = list(map(TokenTree, *sums))
        tokens_before = [tree.tokens[1] for tree in trees]
        regions = list(map(_find_affected_regions, trees, batch["edits"].to_pylist()))
        rewritten = [
            [
                _apply_text_edits(text, region.start, region.end, region.edits)
                for region in doc_regions
            ]
            for text, doc_regions in zip(texts, regions)
        ]
        region_texts = pa.array(
            [part for parts in rewritten for part in parts], pa.large_string()
        )
        # Let leaves grow to twice their initial size so that small insertions need no new leaves.
        leaves = _encode_leaves(encoder, region_texts, 2 * SEGMENTS_PER_LEAF)
        for tree, doc_regions in zip(trees, regions):
            for region, new_leaves in reversed(
                [(region, next(leaves)) for region in doc_regions]
            ):
                tree.overwrite(region.first_leaf, region.last_leaf, *new_leaves)

        applied = [
            [edit for region in doc_regions for edit in region.edits]
            for doc_regions in regions
        ]
        edited = [
            _apply_text_edits(text, 0, len(text), edits)
            for text, edits in zip(texts, applied)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(edited, batch["text"].type),
                **_trees_to_columns(trees),
                "tokens_before": tokens_before,
                "edits_applied": list(map(len, applied)),
                "reencoded_chars": [sum(map(len, parts)) for parts in rewritten],
            }
        )


def _find_affected_regions(
    tree: TokenTree, edits: list[dict] | None
) -> list[_EditRegion]:
    valid_edits = [
        edit for edit in edits or () if None not in (edit["start"], edit["end"])
    ]
    regions: list[_EditRegion] = []
    length, last_end = tree.chars[1], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], 0), length)
        if start < last_end:
            continue
        last_end = min(max(edit["end"], start), length)
        first_leaf, region_start, _ = tree.locate(start - BOUNDARY_CHARS)
        last_leaf, _, region_end = tree.locate(last_end)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(
                _EditRegion(first_leaf, last_leaf, region_start, region_end, [])
            )
        regions[-1].last_leaf, regions[-1].end = last_leaf, region_end
        regions[-1].edits.append((start, last_end, edit["replacement"]))
    return regions


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _encode_leaves(
    encoder: SegmentEncoder, texts: pa.Array, leaf_size: int
) -> Iterator[Leaves]:
    """Yield each text's code point and token counts per leaf of up to `leaf_size` segments."""
    encoded = encoder.encode(texts)
    counts = -(-np.diff(encoded.first_segments) // leaf_size)
    starts = np.repeat(encoded.first_segments[:-1], counts) + leaf_size * concat_ranges(
        0, counts
    )
    bounds = np.append(starts, encoded.first_segments[-1])

    continuation_bytes = np.flatnonzero(get_string_buffers(texts)[0] & 0xC0 == 0x80)
    byte_bounds = encoded.byte_offsets[bounds]
    chars = np.diff(
        byte_bounds - np.searchsorted(continuation_bytes, byte_bounds)
    ).tolist()
    tokens = np.diff(encoded.token_offsets[bounds]).tolist()
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield chars[start:end], tokens[start:end]


def _to_int_lists(column: pa.Array) -> list[list[int]]:
    return [values.tolist() for values in column.to_numpy(zero_copy_only=False)]


def _trees_to_columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }
