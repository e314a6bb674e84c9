"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfgauge.llm.staging import broadcast_if_small, store, stored


@stored
def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges`` has two columns, the endpoints of undirected edges. The smallest node of each
    component is omitted from the output. Each iteration attaches every node to its smallest
    neighbour and contracts the resulting trees, which at least halves the node count every two
    iterations. Neighbours are only ever aggregated, so high-degree nodes are not a bottleneck.
    """
    edges = store(_canonicalize_edges(input_edges))
    labels = None
    while not edges.isEmpty():
        roots = _find_roots(
            edges.groupBy("node").agg(F.min("component").alias("component"))
        )
        lookup = broadcast_if_small(roots)
        edges = store(
            _canonicalize_edges(
                _replace_with_parent(
                    _replace_with_parent(edges, "node", lookup), "component", lookup
                )
            )
        )
        labels = (
            roots
            if labels is None
            else _replace_with_parent(labels, "component", lookup).union(roots)
        )
    return edges if labels is None else labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("component")
    )
    return directed_edges.filter(col("node") != col("component")).distinct()


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, halving the depth per iteration."""
    while True:
        parents = store(parents)
        lookup = broadcast_if_small(parents)
        non_root_nodes = lookup.select(col("node").alias("component"))
        if parents.join(non_root_nodes, "component", "left_semi").isEmpty():
            return parents
        parents = _replace_with_parent(parents, "component", lookup)


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace the node in ``endpoint_col`` with its parent, if it has one."""
    joined = edges.join(parents.toDF(endpoint_col, "parent"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, coalesce("parent", endpoint_col)).select(
        "node", "component"
    )
