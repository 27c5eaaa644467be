"""Find tree roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage. This keeps query plans short, allows recovery from
the last iteration after executor loss, and makes each join a plain two-table join that Spark can
split if a hot node causes skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.scratch import materialize

# Each iteration multiplies the known path length by this value plus one.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for a forest given as (`node`, `parent`) edges.

    Roots have no parent edge and are omitted. Uses pointer jumping: each node advances to the
    furthest known ancestor of its own furthest ancestor, and becomes inactive on reaching its root.
    """
    paths = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    resolved = paths.limit(0)
    while not (unresolved := paths.filter("NOT arrived")).isEmpty():
        known_paths = resolved.unionByName(unresolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, known_paths)
        paths = materialize(unresolved)
        resolved = resolved.unionByName(paths.filter("arrived"))
    return resolved.drop("arrived")


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    next_hops = known_paths.toDF("root", "next_root", "next_depth", "next_arrived")
    return paths.join(next_hops, "root", "left").selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, its component's smallest node, given undirected edges (`a`, `b`).

    Roots themselves are omitted. Each iteration links every node to its smallest neighbour and
    contracts each resulting tree to one node, which halves the node count within two iterations.
    """
    edges = materialize(_canonicalize_edges(edges))
    merges = edges.selectExpr("b AS node", "a AS parent").limit(0)
    while not edges.isEmpty():
        parent_edges = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parent_edges).select("node", "root")
        merges = merges.union(roots)
        contracted = _replace_endpoint_with_root(
            _replace_endpoint_with_root(edges, "a", roots), "b", roots
        )
        edges = materialize(_canonicalize_edges(contracted))
    return find_roots(merges).select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, with the smaller node as `a`."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_endpoint_with_root(
    edges: DataFrame, endpoint: str, roots: DataFrame
) -> DataFrame:
    joined = edges.join(roots.toDF(endpoint, "root"), endpoint, "left")
    return joined.withColumn(endpoint, F.coalesce("root", endpoint)).select("a", "b")
