"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path. Each node's neighbors are aggregated
to their minimum rather than collected, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendscope.operators.joins import lookup_join
from sendscope.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has endpoints ``a`` and ``b``. Roots and isolated nodes have no output row.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``node_col``, defaulting to the node itself."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return lookup_join(df, roots, node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbors = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbors, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest lower neighbor, if any."""
    joined = _with_lowest_neighbour(edges, "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_lowest_neighbour(edges, "node").select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("outward"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("outward") > 0) & (F.col("all") > 1)).isEmpty()
