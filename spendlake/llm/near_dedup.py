"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text and split it into bands. Identical texts become one node.
2. Assign the nodes in each LSH bucket to a pivot, the bucket's smallest node. Any two nodes that
   share a band therefore share a pivot, so candidate pairs are never materialized.
3. Send each pivot group to a task, which computes exact similarities for texts that are not yet
   connected and returns only the edges that merge two clusters.
4. Split groups that are too large for one task into blocks, replicating the pivot to each block.
   This connects a group of near duplicates of any size in linear time.
5. If an oversized group still spans several clusters, rebucket its nodes by their rarest shingles
   to separate texts that only share a template, then repeat steps 2 to 4 on the new buckets.
6. Compare any nodes still outside an oversized group's largest cluster with all of the group's
   blocks. As a result, no bucket is capped and no connection is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import to_binary_array, to_list_array, iter_text_slices
from spendlake.llm.components import find_connected_components, relabel
from spendlake.llm.frames import (
    document_key,
    prepare_for_python_stage,
    sanitized_text,
    exclude_documents,
)
from spendlake.llm.prob_minhash import (
    compute_band_hashes,
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from spendlake.llm.rare_shingles import bucket_by_rare_shingles
from spendlake.operators.joins import broadcast_if_small
from spendlake.sources.scratch import materialize

_SLICE_BYTES = 2**18
_BAND_SCHEMA = (
    "doc_key struct<doc_id bigint, text_hash bigint>, fingerprint binary, bytes int, "
    "bands array<bigint>"
)
_SKETCH_SCHEMA = "node bigint, text string, sketch binary"
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
_ERROR_MARGIN_SIGMAS = 6


class NearDuplicateRule(NamedTuple):
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 17,000 at a similarity of 0.8 and 1 in
    four million at 0.85. The block limits bound per-task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6
    block_texts: int = 64
    block_bytes: int = 2**22


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and a `kept` flag for every input row.

    Two texts share an edge if the probability Jaccard similarity of their weighted word shingles
    meets the threshold, and clusters are the connected components. Words are split on ASCII
    whitespace, with A-Z lowercased. The row with the smallest id is kept and supplies `class_id`.

    A text shorter than one shingle counts as a single shingle, so null, empty and blank texts form
    one cluster. Long texts are not truncated. Null ids sort last, and ties between duplicate rows
    keep exactly one. Other columns are ignored, and empty input returns no rows.
    """
    return _classes(docs, rule).select(
        "doc_key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps for each cluster, with all its columns.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    duplicate_keys = materialize(
        _classes(docs, rule)
        .filter("class_size > 1")
        .groupBy("doc_key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    retained_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("one_stays").select(
        F.col("doc_key").alias("repeated_key")
    )
    if tied_keys.isEmpty():
        return retained_docs
    rows = docs.select(
        document_key(docs).alias("repeated_key"), F.struct("*").alias("row")
    )
    tied_rows = rows.join(broadcast_if_small(tied_keys), "repeated_key", "left_semi")
    deduped = tied_rows.groupBy("repeated_key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return retained_docs.union(deduped.select("row.*"))


def _classes(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    texts = docs.select(document_key(docs).alias("doc_key"), sanitized_text(docs))
    fingerprinted = prepare_for_python_stage(texts).withColumns(
        {"fingerprint": F.unhex(F.sha2("text", 256)), "bytes": F.octet_length("text")}
    )
    banded = fingerprinted.mapInArrow(partial(_compute_lsh_bands, rule), _BAND_SCHEMA)
    rows = materialize(banded.withColumn("row", F.monotonically_increasing_id()))

    sort_key = F.struct(
        F.col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key", "row"
    )
    nodes = materialize(
        rows.groupBy("fingerprint")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("bytes").alias("bytes"),
            F.any_value("bands").alias("bands"),
        )
        .withColumn("node", F.col("first.row"))
    )
    labels = _cluster_nodes(nodes, texts, rule)
    initial_labels = nodes.select(
        "fingerprint", "first", "copies", F.col("node").alias("label")
    )
    labelled = relabel(initial_labels, "label", labels)
    duplicate_clusters = materialize(
        labelled.groupBy("label")
        .agg(F.min("first").alias("keeper"), F.sum("copies").alias("class_size"))
        .filter("class_size > 1")
    )
    assignments = labelled.join(broadcast_if_small(duplicate_clusters), "label")
    is_unique = F.col("keeper").isNull()
    class_id = F.when(is_unique, F.col("doc_key.doc_id")).otherwise(
        F.col("keeper.doc_key.doc_id")
    )
    return rows.join(assignments, "fingerprint", "left").select(
        "doc_key",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_unique | (F.col("row") == F.col("keeper.row"))).alias("kept"),
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return `node` and its cluster `label` for nodes with at least one edge."""
    load = F.greatest(
        F.col("bytes") / rule.block_bytes, F.lit(1 / rule.block_texts)
    ).alias("load")
    band_entries = nodes.select(
        "node", F.col("node").alias("label"), load, F.explode("bands").alias("bucket")
    )
    members = _assign_pivots(band_entries, F.min("node"))
    keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.doc_key"
    )
    candidates = texts.join(broadcast_if_small(materialize(keys)), "doc_key").select(
        "node", "text"
    )
    sketches = materialize(
        candidates.distinct().mapInArrow(
            partial(_compute_sketches, rule), _SKETCH_SCHEMA
        )
    )

    oversized = _find_oversized_groups(members)
    edges = _verify_candidates(_build_pivot_tiles(members, oversized), sketches, rule)
    labels = find_connected_components(edges)
    if (unresolved := _get_unresolved_members(members, oversized, labels)) is None:
        return labels

    members = _rebucket_by_rare_shingles(unresolved, sketches, rule)
    if members.isEmpty():
        return labels
    oversized = _find_oversized_groups(members)
    edges = edges.union(
        _verify_candidates(
            _filter_unresolved_tiles(_build_pivot_tiles(members, oversized)),
            sketches,
            rule,
        )
    )
    labels = find_connected_components(edges)
    if (unresolved := _get_unresolved_members(members, oversized, labels)) is None:
        return labels

    new_edges = _verify_candidates(_build_unmatched_tiles(unresolved), sketches, rule)
    return (
        labels
        if new_edges.isEmpty()
        else find_connected_components(edges.union(new_edges))
    )


def _assign_pivots(entries: DataFrame, pivot: Column) -> DataFrame:
    """Return `pivot`, `node`, `label` and `load` for entries in buckets with multiple labels."""
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(pivot.alias("pivot"), _has_multiple_labels())
        .filter("is_divided")
        .drop("is_divided")
    )
    with_pivots = entries.join(broadcast_if_small(buckets), "bucket")
    return materialize(with_pivots.select("pivot", "node", "label", "load").distinct())


def _rebucket_by_rare_shingles(
    members: DataFrame, sketches: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Bucket nodes by rare shingle, using the node with the highest `typicality` as the pivot."""
    nodes = materialize(members.select("node", "label", "load").distinct())
    texts = sketches.join(broadcast_if_small(nodes), "node", "left_semi")
    entries = bucket_by_rare_shingles(texts, rule.shingle_words, rule.threshold)
    most_typical = F.max_by("node", F.struct("typicality", "node"))
    return _assign_pivots(entries.join(broadcast_if_small(nodes), "node"), most_typical)


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    return materialize(
        members.groupBy("pivot").agg(_block_count("blocks")).filter("blocks > 1")
    )


def _get_unresolved_members(
    members: DataFrame, oversized: DataFrame, labels: DataFrame
) -> DataFrame | None:
    """Return the relabelled members of oversized groups that span multiple clusters, or None."""
    if oversized.isEmpty():
        return None
    nodes = members.join(broadcast_if_small(oversized), "pivot", "left_semi")
    nodes = materialize(
        relabel(nodes.withColumn("label", F.col("node")), "label", labels)
    )
    pivots = materialize(
        nodes.groupBy("pivot").agg(_has_multiple_labels()).filter("is_divided")
    )
    if pivots.isEmpty():
        return None
    return nodes.join(broadcast_if_small(pivots), "pivot", "left_semi")


def _build_pivot_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Build one tile per block of each pivot group, replicating the pivot to every tile."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, _index_range(num_blocks)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    with_block_counts = members.join(broadcast_if_small(oversized), "pivot", "left")
    return with_block_counts.select(
        "pivot", "node", "label", F.explode(tile_ids).alias("tile")
    )


def _filter_unresolved_tiles(tiles: DataFrame) -> DataFrame:
    """Keep only tiles that span multiple clusters."""
    tile_window = Window.partitionBy("pivot", "tile")
    is_unresolved = F.min("label").over(tile_window) < F.max("label").over(tile_window)
    return (
        tiles.withColumn("is_divided", is_unresolved)
        .filter("is_divided")
        .drop("is_divided")
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of nodes outside a group's largest cluster with every block of the group."""
    cluster_loads = members.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    grids = materialize(
        cluster_loads.groupBy("pivot")
        .agg(
            F.max_by("label", "load").alias("largest"),
            _block_count("columns"),
            F.ceil(F.sum("load") - F.max("load")).alias("rows"),
        )
        .filter("rows > 0")
    )
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    col_tiles = F.transform(
        _index_range(num_rows), lambda i: i * num_cols + _assign_block(num_cols)
    )
    row_tiles = F.transform(
        _index_range(num_cols), lambda j: _assign_block(num_rows) * num_cols + j
    )
    is_unmatched = F.col("label") != F.col("largest")
    tile_ids = F.when(is_unmatched, F.array_union(col_tiles, row_tiles)).otherwise(
        col_tiles
    )
    with_grids = members.join(broadcast_if_small(grids), "pivot")
    return with_grids.select(
        "pivot", "node", "label", F.explode(tile_ids).alias("tile")
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") < F.max("label")).alias("is_divided")


def _block_count(name: str) -> Column:
    return F.ceil(F.sum("load")).alias(name)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), num_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _verify_candidates(
    tiles: DataFrame, sketches: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return edges (`a`, `b`) joining the similar nodes in each tile that are not yet connected."""
    # Distribute a group's tiles round-robin. They are small but slow, so partitions must not be coalesced.
    num_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_id = F.pmod(F.hash("pivot") + F.col("tile"), F.lit(num_tasks)).cast("int")
    partitioned = (
        tiles.join(sketches, "node")
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    grouped = partitioned.groupBy("task", "pivot", "tile")
    return materialize(
        grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, rule), "a bigint, b bigint"
        )
    )


def _find_tile_edges(tile: pa.Table, rule: NearDuplicateRule) -> pa.Table:
    slices = iter_text_slices(tile.select(["text"]).to_batches())
    bags = [
        b
        for s in slices
        for b in compute_weighted_shingles(s["text"], rule.shingle_words).split()
    ]
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(bags), -1
    )
    registers = sketches.shape[1]
    threshold = rule.threshold
    min_matches = registers * threshold - _ERROR_MARGIN_SIGMAS * sqrt(
        registers * threshold * (1 - threshold)
    )

    labels = tile["label"].to_numpy().copy()
    edges = []
    for i in range(1, len(bags)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        matches = (sketches[candidates] == sketches[i]).sum(axis=1)
        ranked_indices = np.argsort(-matches)[
            : np.count_nonzero(matches >= min_matches)
        ]
        for j in candidates[ranked_indices].tolist():
            is_disconnected = labels[j] != labels[i]
            if (
                is_disconnected
                and probability_jaccard(bags[j], bags[i]) >= threshold - 1e-9
            ):
                labels[labels == labels[i]] = labels[j]
                edges.append((j, i))
    a, b = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})


def _compute_lsh_bands(
    rule: NearDuplicateRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        hashes = compute_band_hashes(
            _compute_batch_signatures(batch, rule), rule.bands
        ).ravel()
        bands = to_list_array(hashes, np.arange(batch.num_rows + 1) * rule.bands)
        yield batch.drop_columns("text").append_column("bands", bands)


def _compute_sketches(
    rule: NearDuplicateRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a `sketch` with one byte per register. Collisions only cause extra verification."""
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        sketches = _compute_batch_signatures(batch, rule).astype(np.uint8)
        offsets = np.arange(batch.num_rows + 1) * sketches.shape[1]
        yield batch.append_column("sketch", to_binary_array(sketches.ravel(), offsets))


def _compute_batch_signatures(
    batch: pa.RecordBatch, rule: NearDuplicateRule
) -> np.ndarray:
    bags = compute_weighted_shingles(batch["text"], rule.shingle_words)
    return compute_signatures(bags, rule.bands * rule.rows_per_band)
