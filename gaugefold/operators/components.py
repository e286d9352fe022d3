"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in
roughly O(log n) iterations, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from gaugefold.sources.scratch import materialize


def _with_min_root(edges: DataFrame, endpoint_col: str, how: str) -> DataFrame:
    """Add ``smallest``, the minimum root of the node in each edge's ``endpoint_col``.

    The join key is wrapped in an array so that the join does not share its partitioning with an
    aggregate. This lets Spark split the skewed partitions of high-degree nodes.
    """
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    lookup = min_roots.select(array("node").alias("key"), "smallest")
    return edges.withColumn("key", array(endpoint_col)).join(lookup, "key", how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    new_root = coalesce("smallest", "root").alias("root")
    return _with_min_root(edges, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        _with_min_root(edges, "node", "inner")
        .select(new_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter((col("has_root") == 1) & (col("links") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    Each row of ``edges`` connects a ``node`` to a smaller id, its provisional ``root``.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
