"""Prefix filtering to separate heavily overlapping texts, such as pages that share a template.

Shingles are ordered by document frequency. A shingle's `reach` in a text is the cumulative weight
of that shingle and all more frequent ones. The shared weight of two texts is therefore bounded by
the reaches `a` and `b` of their rarest common shingle, and their probability Jaccard similarity is
at most `1 / (1 / a + 1 / b - 1)`. A text is indexed only by the shingles for which this upper bound
can meet the threshold. Every similar pair thus shares a bucket, and a common template only puts
texts in the same bucket if it is enough on its own to make them near duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import parent_indices, iter_text_slices
from spendlake.llm.prob_minhash import compute_weighted_shingles
from spendlake.sources.scratch import materialize, staged

_SLICE_BYTES = 2**18
_SHINGLE_SCHEMA = "node bigint, bucket bigint, weight double"
_ROUNDING_TOLERANCE = 1e-6


def bucket_by_rare_shingles(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return (`node`, `bucket`) rows such that any two similar texts share at least one bucket.

    `texts` must have one row per `node` and a non-null `text`. The result also includes each node's
    `typicality`, the weighted mean log document frequency of its shingles.
    """
    exploded = texts.select("node", "text").mapInArrow(
        partial(_explode_shingles, shingle_words), _SHINGLE_SCHEMA
    )
    node_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    cumulative_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_weight = F.sum("weight").over(cumulative_window).alias("reach")
    typicality = (
        F.sum(F.col("weight") * F.log("holders")).over(full_window).alias("typicality")
    )

    # Materialize both aggregates so Spark can split skewed partitions when joining on hot shingles.
    with staged(exploded) as shingles:
        doc_freqs = shingles.groupBy("bucket").agg(F.count("*").alias("holders"))
        with staged(doc_freqs.filter("holders > 1")) as shared_freqs:
            shared = shingles.join(shared_freqs, "bucket").select(
                "node", "bucket", cum_weight, typicality
            )
            rare = materialize(
                shared.filter(F.col("reach") >= threshold - _ROUNDING_TOLERANCE)
            )
    max_reach = materialize(rare.groupBy("bucket").agg(F.max("reach").alias("longest")))
    upper_bound = 1 / (1 / F.col("reach") + 1 / F.col("longest") - 1)
    entries = rare.join(max_reach, "bucket").filter(
        upper_bound >= threshold - _ROUNDING_TOLERANCE
    )
    return entries.select("node", "bucket", "typicality")


def _explode_shingles(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        shingles, weights, offsets = compute_weighted_shingles(
            batch["text"], shingle_words
        )
        node = batch["node"].take(parent_indices(offsets))
        yield pa.record_batch(
            {"node": node, "bucket": shingles.view(np.int64), "weight": weights}
        )
