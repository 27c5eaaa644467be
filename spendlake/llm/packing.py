"""Bin packing of tokenized documents into as few training sequences as possible.

Full-length pieces need no search or shuffle. The rest are hash-partitioned into shards of bounded
size, each packed with best-fit decreasing and refined by local search. Underfilled sequences are
then resharded and repacked until a round no longer fills or eliminates enough of them.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
)
from spendlake.llm.bin_search import Bin, best_fit_decreasing, improve_packing
from spendlake.llm.frames import document_id, prepare_for_python_stage, sanitized_text
from spendlake.llm.tokenizing import TOKEN_TYPE, SegmentEncoder, resolve_tokenizer_path
from spendlake.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES_PER_SHARD = 20_000

# Run another round only if the last one filled or eliminated at least this many sequences per piece.
_MIN_IMPROVEMENT = 1e-4
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result if it exceeds `capacity`.

    Returns `doc_id`, a zero-based `piece` index, its `start` in the document, its `length`, and its
    `ids` as little-endian uint32 values. Only a document's first piece can be shorter than
    `capacity`. `tokenizer` is the path to a byte-level BPE file that must exist on every executor.

    Null or empty text produces only `end_id`. Each row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    split_fn = partial(
        _split_into_pieces, resolve_tokenizer_path(tokenizer), capacity, end_id
    )
    return prepare_for_python_stage(
        docs.select(document_id(docs), sanitized_text(docs))
    ).mapInArrow(split_fn, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset` within that sequence.

    Pieces are contiguous, and sequence ids are arbitrary. Existing `sequence_id` and `offset`
    columns are replaced; all others are preserved. Duplicate rows are packed individually, and
    empty input returns no rows. A length that is null or outside 1 to `capacity` raises an error.
    """
    is_valid = F.col("length").between(1, capacity)
    length_error = F.raise_error(f"a piece must have 1 to {capacity} tokens")
    items = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.when(is_valid, F.col("length"))
            .otherwise(length_error)
            .cast("bigint")
            .alias("size"),
            F.monotonically_increasing_id().alias("item"),
        )
    )
    initial = items.withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("bigint")}
    )
    is_short = F.col("size") < capacity
    placements = _compute_placements(
        initial.filter(is_short).drop("piece"), capacity, pieces_per_shard
    )
    packed = items.filter(is_short).join(
        placements.select("item", "sequence_id", "offset"), "item"
    )
    return (
        initial.filter(~is_short)
        .unionByName(packed)
        .select("piece.*", "sequence_id", "offset")
    )


def build_token_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    tokenizer: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SegmentEncoder(tokenizer)
    for batch in iter_text_slices(batches):
        encoded = encoder.encode(batch["text"])
        text_offsets = encoded.token_offsets[encoded.first_segments]
        ids = np.insert(encoded.ids, text_offsets[1:], end_id)
        token_counts = np.diff(text_offsets) + 1
        piece_counts = -(-token_counts // capacity)

        doc_idx = parent_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        ends = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(ends - starts) * TOKEN_TYPE.itemsize
                ),
            }
        )


def _compute_placements(
    initial: DataFrame, capacity: int, pieces_per_shard: int
) -> DataFrame:
    """Pack items using only their sizes, starting from one sequence per item."""
    completed = []
    pending = initial.withColumn("is_full", F.lit(False))
    schema = pending.schema
    num_sequences = num_rows = pending.count()
    min_reduction = max(1, num_rows * _MIN_IMPROVEMENT)
    for iteration in count():
        num_shards = max(1, ceil(num_rows / pieces_per_shard))
        shard = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_shards)
        ).cast("int")
        sharded = pending.withColumn("shard", shard).repartitionById(
            num_shards, "shard"
        )
        packed = sharded.groupBy("shard").applyInArrow(
            lambda t: _optimize_shard(t, capacity), schema
        )
        if num_shards == 1:
            break
        packed = materialize(packed)
        underfilled = packed.filter("NOT is_full")
        num_rows, num_open = underfilled.agg(
            F.count("*"), F.count_if(F.col("offset") == 0)
        ).first()
        if num_sequences - num_open < min_reduction:
            break
        completed.append(packed.filter("is_full"))
        pending, num_sequences = underfilled, num_open
    return reduce(DataFrame.union, completed, packed)


def _optimize_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Run local search from the current packing, or best-fit decreasing if it uses fewer bins."""
    order = np.argsort(shard["item"].to_numpy())
    sizes = shard["size"].to_numpy()[order].tolist()
    current_bins: dict[int, Bin] = {}
    for item, sequence_id in enumerate(shard["sequence_id"].to_numpy()[order].tolist()):
        current_bins.setdefault(sequence_id, []).append(item)
    initial_bins = min(
        list(current_bins.values()), best_fit_decreasing(sizes, capacity), key=len
    )
    return _build_placement_table(
        shard, order, improve_packing(initial_bins, sizes, capacity), capacity
    )


def _build_placement_table(
    shard: pa.Table, order: np.ndarray, bins: list[Bin], capacity: int
) -> pa.Table:
    """Return the shard's rows with sequence ids and offsets. `bins` holds indices into `order`.

    The fixed ordering keeps task retries deterministic regardless of input row order.
    """
    row_indices = order[np.concatenate(bins)]
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_indices = parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(shard["size"].to_numpy()[row_indices])
    items = shard["item"].to_numpy()[row_indices]
    bin_starts = bin_offsets[bin_indices]
    return pa.table(
        {
            "size": np.diff(token_offsets),
            "item": items,
            "sequence_id": items[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "is_full": (np.diff(token_offsets[bin_offsets]) == capacity)[bin_indices],
        }
    )
