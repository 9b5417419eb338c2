"""Distributed connected components for large graphs.

Uses randomised contraction: each iteration merges every node into its lowest-hash neighbour
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Reseeding the hash
per iteration removes a constant fraction of the nodes regardless of topology, so even a long chain
converges in a logarithmic number of iterations, each on a smaller graph. Every iteration is
materialised to the shared scratch directory, so executor loss costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
# Input edges mostly form star graphs centred on their smallest node, which hash ordering would only
# halve per iteration. The first iterations therefore merge into the smallest neighbour instead.
VALUE_ORDERED_ITERATIONS = 2


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` that has an edge to another node.

    ``edges`` has columns ``node`` and ``other`` of the same type. Each label is a node in its
    component. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(_canonicalize_edges(edges), "edges")
    merges: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        num_partitions = max(parallelism, edge_count // EDGES_PER_TASK)
        max_nodes = 2 * edge_count
        targets = materialize(
            _find_merge_targets(edges, len(merges)).coalesce(num_partitions), "merges"
        )
        merges.append((targets, max_nodes))
        for _ in ("node", "other"):
            relabeled = skew_aware_join(
                edges, targets, ["node"], spread_by="other", table_rows=max_nodes
            )
            edges = relabeled.selectExpr("other AS node", "label AS other")
        edges = materialize(
            _canonicalize_edges(edges).coalesce(num_partitions), "edges"
        )

    labels, max_labels = merges.pop() if merges else (edges.toDF("node", "label"), 0)
    for targets, max_nodes in reversed(merges):
        mapping = targets.toDF("start", "node")
        resolved = skew_aware_join(
            mapping, labels, ["node"], spread_by="start", table_rows=max_labels
        )
        labels = resolved.selectExpr("start AS node", "coalesce(label, node) AS label")
        max_labels = max_nodes
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.filter("node != other").distinct()


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest sort key."""

    def sort_key(column: str) -> str:
        priority = (
            "0"
            if iteration < VALUE_ORDERED_ITERATIONS
            else f"xxhash64({iteration}, {column})"
        )
        return f"struct({priority} AS priority, {column} AS label)"

    return (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(
            expr(f"least(min({sort_key('other')}), {sort_key('node')}).label AS label")
        )
    )
