"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from almoner.llm.steps import IntermediateStore


def connected_components(edges: DataFrame, store: IntermediateStore) -> DataFrame:
    """Return ``(node, component)`` rows, labelling each node with the smallest node in its component.

    The smallest node itself is omitted. ``edges`` has two columns of the same orderable type. Edge direction,
    duplicate edges, self-loops and edges with a null endpoint are ignored.

    Implements union-find by graph contraction. Each iteration hooks every node to its smallest neighbour, compresses
    the resulting trees and drops the edges within a tree. Every two iterations at least halve the number of nodes that
    still have an edge. Adjacency lists are never collected, so a high-degree node only goes through partial
    aggregation and skewed joins that Spark can split.
    """
    edges, num_edges = store.save_and_count(_orient_edges(edges))
    labels = None
    while num_edges:
        roots = _compress_paths(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "component"), store
        )
        edges, num_edges = store.save_and_count(
            _orient_edges(
                relabel_nodes(relabel_nodes(edges, "high", roots), "low", roots)
            )
        )
        labels = (
            roots
            if labels is None
            else store.save(
                relabel_nodes(labels, "component", roots).unionByName(roots)
            )
        )
    return edges.toDF("node", "component").limit(0) if labels is None else labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label. Unlabelled nodes are left unchanged."""
    joined_df = df.join(
        labels.toDF("_node", "_label"), col(column) == col("_node"), "left"
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop(
        "_node", "_label"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_df = edges.toDF("one", "other").where(col("one") != col("other"))
    return valid_df.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _compress_paths(parents: DataFrame, store: IntermediateStore) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping. Each self-join halves the path length."""
    parents, num_updated = store.save_and_count(parents)
    while num_updated:
        joined_df = parents.join(
            parents.toDF("component", "above"), "component", "left"
        )
        updated_df = joined_df.select(
            "node", coalesce("above", "component"), isnotnull("above")
        )
        parents, num_updated = store.save_and_count(
            updated_df.toDF("node", "component", "moved"), col("moved")
        )
        parents = parents.drop("moved")
    return parents
