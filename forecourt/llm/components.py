"""Distributed connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.operators.joins import Lookup


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Run one round of pointer jumping towards the smallest node, preserving connectivity.

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge is replaced by one between its endpoints' parents.
    """
    parents = Lookup(
        materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    )
    root_parents = parents.narrowed(F.lit(True), {"root": "node", "above": "parent"})
    joined_df = root_parents.attach_to(parents.attach_to(edges, ["node"]), ["root"])
    is_parent_edge = F.col("root") == F.col("parent")
    src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    dst = F.coalesce("above", "root")
    return (
        joined_df.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .agg(F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("moved"))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Self-loops, duplicates and edges with a null endpoint
    are ignored. Each iteration halves path lengths, and the edge count never grows.
    """
    endpoints = input_edges.toDF("one", "other").filter("one != other")
    edges = endpoints.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.distinct())
    while True:
        updated_edges = materialize(_shortcut_edges(edges))
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
