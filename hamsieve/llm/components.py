"""Connected components of a graph of any size or diameter, in a logarithmic number of iterations.

The large-star and small-star steps of Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014,
redirect edges towards smaller nodes until each component is a star. The edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.operators.joins import compute_salt
from hamsieve.runtime import truncate_lineage


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum ``other`` per ``node``. Pre-aggregating by salt avoids skew on hub nodes."""
    salted = edges.withColumn("salt", compute_salt(edges, "other"))
    partial_minima = salted.groupBy("node", "salt").agg(
        F.min("other").alias("smallest")
    )
    minima = partial_minima.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy("node"))
    )
    return salted.join(minima, ["node", "salt"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return ascending_edges.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), F.col("smallest").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return (
        bounds.where(
            (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
        ).count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in the ``node, other`` edge list.

    The root is the smallest node in its component.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = truncate_lineage(oriented_edges.where(F.col("node") != F.col("other")))
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges.select("node", F.col("other").alias("root")).distinct()
