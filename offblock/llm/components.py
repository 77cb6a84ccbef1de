"""Distributed connected components for graphs of any size."""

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
    nullif,
    struct,
)

from offblock.llm.tables import store


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of the same orderable type. The result omits roots and nodes
    whose only edges are self-loops or have a null endpoint. In each iteration, every node takes its
    smallest neighbour as its parent, transfers its other edges to that parent, and relinks to its
    grandparent. The number of iterations is logarithmic in the length of the longest path.
    Adjacency lists are never materialised.
    """
    edges = store(
        _orient_edges(input_edges, *map(col, input_edges.columns)), scratch_dir
    )
    while not (parents := store(_find_non_star_nodes(edges), scratch_dir)).isEmpty():
        with_parents = edges.join(parents.toDF("node", "parent"), "node", "left").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = coalesce(nullif("parent", "root"), "node")
        edges = store(
            _orient_edges(with_parents, new_src, coalesce("above", "root")), scratch_dir
        )
    return edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return each node that is neither the centre nor a leaf of a star, with its parent."""
    endpoints = array(
        struct(col("node"), col("root").alias("parent")),
        struct(col("root").alias("node"), lit(None).alias("parent")),
    )
    by_node = edges.select(inline(endpoints)).groupBy("node")
    node_stats = by_node.agg(
        F.min("parent").alias("parent"), count("*").alias("degree")
    )
    return node_stats.filter("parent IS NOT NULL AND degree > 1").drop("degree")
