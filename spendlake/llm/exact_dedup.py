"""Exact deduplication using Patricia tries keyed on the full text.

Each scan task first deduplicates locally in a trie, so even a text that makes up a third of the
corpus is shuffled once per trie flush rather than once per row. The distinct texts are then
partitioned by length and content hash, and a trie in each partition resolves the canonical document
and copy count for each text.

The reduce-side tries spill by subtree. Their keys are prefixed with the content hash, and rows
arrive sorted by it. Pending subtrees stay in Spark's sorter, which spills them to disk, and
completed ones are flushed whenever the trie exceeds its memory budget.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.frames import document_id, prepare_for_python_stage
from spendlake.llm.patricia import PatriciaTrie
from spendlake.sources.scratch import materialize

TRIE_BYTES = 32 * 2**20

# Rows with `copies` are per-text aggregates holding the current canonical document; rows without
# it are individual documents.
_ROW_SCHEMA = "digest binary, rank bigint, doc_id bigint, copies bigint, content binary"
_ARROW_TYPES = {
    "digest": pa.binary(),
    "rank": pa.int64(),
    "doc_id": pa.int64(),
    "copies": pa.int64(),
    "content": pa.binary(),
}
_ROWS_PER_BATCH = 1024


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore: bytes = b"",
    rank: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for each input row.

    Texts are compared after removing the ASCII characters in `ignore`, and `digest` is the SHA-256
    of the normalised text. Each duplicate group keeps the row with the lowest integer `rank`,
    breaking ties by smallest id.

    Null text is treated as empty, a null rank as 0, and null ids sort last. If rows tie on every
    field, exactly one is `kept`. Texts are compared in full regardless of length. Other columns are
    ignored, and empty input produces no rows.
    """
    texts = docs.select(
        document_id(docs),
        F.coalesce(F.lit(rank).cast("bigint"), F.lit(0)).alias("rank"),
        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"),
    )
    preaggregated = prepare_for_python_stage(texts).mapInArrow(
        partial(_deduplicate_partition, ignore, trie_bytes), _ROW_SCHEMA
    )
    # Document rows only pass through this shuffle, so salt them by id and source partition to
    # avoid skew from heavily duplicated texts.
    is_document = F.col("copies").isNull()
    resolved = (
        preaggregated.withColumn(
            "origin", F.when(is_document, F.hash("doc_id", F.spark_partition_id()))
        )
        .repartition(F.octet_length("content"), "digest", "origin")
        .sortWithinPartitions("digest")
        .mapInArrow(partial(_resolve_canonical_docs, trie_bytes), _ROW_SCHEMA)
    )
    indexed = materialize(
        resolved.drop("content").withColumn("row", F.monotonically_increasing_id())
    )

    canonical_docs = (
        indexed.groupBy("digest", "rank", F.col("doc_id").alias("keep_id"))
        .agg(
            F.max("copies").alias("group_size"),
            F.min(F.when(is_document, F.col("row"))).alias("keep_row"),
        )
        .filter("group_size IS NOT NULL")
    )
    is_canonical = (F.col("row") == F.col("keep_row")).alias("kept")
    group_members = indexed.filter(is_document).join(canonical_docs, "digest")
    return group_members.select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest"
    )


def _deduplicate_partition(
    ignore: bytes, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    for batch in batches:
        doc_rows = []
        for doc_id, rank, text in zip(*batch.to_pydict().values()):
            content = text.translate(None, ignore)
            digest = sha256(content).digest()
            trie.insert(content, _make_sort_key(rank, doc_id, digest))
            doc_rows.append((digest, rank, doc_id, None, None))
            if trie.held_bytes > trie_bytes:
                yield from _drain_trie(trie, with_content=True)
        yield from _to_record_batches(doc_rows)
    yield from _drain_trie(trie, with_content=True)


def _resolve_canonical_docs(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, previous_digest = PatriciaTrie(), None
    for batch in batches:
        rows = batch.select(list(_ARROW_TYPES))
        yield rows.filter(rows["copies"].is_null())
        aggregates = rows.filter(rows["copies"].is_valid())
        for digest, rank, doc_id, copies, content in zip(
            *aggregates.to_pydict().values()
        ):
            if digest != previous_digest and trie.held_bytes > trie_bytes:
                yield from _drain_trie(trie, with_content=False)
            previous_digest = digest
            trie.insert(digest + content, _make_sort_key(rank, doc_id, digest), copies)
    yield from _drain_trie(trie, with_content=False)


def _make_sort_key(rank: int, doc_id: int | None, digest: bytes) -> tuple:
    return rank, doc_id is None, doc_id, digest


def _drain_trie(trie: PatriciaTrie, with_content: bool) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for terminal in trie.drain():
            rank, _, doc_id, digest = terminal.smallest
            yield digest, rank, doc_id, terminal.count, (
                terminal.key if with_content else None
            )

    return _to_record_batches(iter_rows())


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), pa.schema(_ARROW_TYPES))
