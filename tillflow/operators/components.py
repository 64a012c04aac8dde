"""Connected components by iterative graph contraction.

Each iteration merges every node into the highest-degree node in its neighbourhood and drops the resulting
self-loops, until no edges remain. A hub merges with all its neighbours in one iteration. Ties are broken by a hash
reseeded each iteration, so long chains shrink by a constant factor (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Only aggregations and joins are used; adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillflow.operators.joins import join_dimension
from tillflow.storage.scratch import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component` and the component's `size`, given edges between `a` and `b`.

    A component's id is its smallest node. Add a self-loop to include an isolated node.
    """
    edges = materialize(_to_undirected_edges(edges.dropna(subset=["a", "b"])))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_label_by_highest_degree(edges, seed=len(mappings)))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        intermediate_df = edges
        edges = materialize(
            _to_undirected_edges(contracted.where(col("a") != col("b")))
        )
        delete_materialized(intermediate_df)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = _relabel_nodes(mapping, "label", labels)
    labels = materialize(labels)
    for intermediate_df in [edges, *mappings]:
        delete_materialized(intermediate_df)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_dimension(labels, components, "label").drop("label")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_by_highest_degree(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the highest-degree node among itself and its neighbours."""

    def build_edge(node: str, neighbour: str) -> Column:
        return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))

    def sort_key(degree: Column, node: str) -> Column:
        return struct(
            degree.alias("degree"),
            xxhash64(node, lit(seed)).alias("luck"),
            col(node).alias("node"),
        )

    adjacency = edges.select(inline(array(build_edge("a", "b"), build_edge("b", "a"))))
    degrees = adjacency.groupBy("neighbour").agg(count("*").alias("degree"))
    best = greatest(
        F.max(sort_key(col("degree"), "neighbour")), sort_key(count("*"), "node")
    )
    return (
        join_dimension(adjacency, degrees, "neighbour", "inner")
        .groupBy("node")
        .agg(best["node"].alias("label"))
    )


def _relabel_nodes(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        col("node").alias(node_column), col("label").alias("_target")
    )
    joined = join_dimension(df, lookup, node_column)
    return joined.withColumn(node_column, coalesce("_target", node_column)).drop(
        "_target"
    )
