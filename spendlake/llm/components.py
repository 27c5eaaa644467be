"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Edges are hashed into partitions of bounded size, and each task labels its local components with
the node that has the lowest random priority. Each node takes its lowest-priority label, which
merges a fixed fraction of the nodes per iteration. Edges of high-degree nodes are distributed like
any others. Each iteration is materialized to shared storage, and the recursion ends once the
contracted graph fits in a single partition.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import mix64
from spendlake.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each `node` in the graph with the `label` of its connected component.

    `edges` must be materialized, with 64-bit integer endpoints `a` and `b`. The label is the id of
    one of the nodes in the component.
    """
    num_partitions = max(1, ceil(edges.count() / edges_per_task))
    partition_id = F.pmod(
        F.xxhash64("a", "b", F.lit(seed)), F.lit(num_partitions)
    ).cast("int")
    local_labels = (
        edges.withColumn("part", partition_id)
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            _make_component_labeler(seed), "node bigint, label bigint, priority bigint"
        )
    )
    if num_partitions == 1:
        return materialize(local_labels.drop("priority"))

    labels = materialize(
        local_labels.groupBy("node").agg(F.min_by("label", "priority").alias("label"))
    )
    contracted = relabel(relabel(edges, "a", labels), "b", labels).filter("a <> b")
    remaining_edges = contracted.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    contracted_labels = find_connected_components(
        materialize(remaining_edges), edges_per_task, seed + 1
    )
    return materialize(relabel(labels, "label", contracted_labels))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its label, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _make_component_labeler(seed: int):
    def label_components(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_component_roots(*np.split(ranks, 2), len(priorities))
        return pa.table(
            {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
        )

    return label_components


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component. Nodes are numbered from 0."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
