"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tidewheel.llm.frames import ScratchDir, aggregate_for_skew_join


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (`node`, `root`) for every non-root node in the edge list `pairs` (`left`, `right`).

    `root` is the smallest node in the component. The edge count never grows, and a path graph
    converges in a logarithmic number of iterations. Neighbours are reduced to their minimum before
    each shuffle rather than collected, so a single component can be arbitrarily large.
    """
    edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = scratch.store(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star: a node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    is_unresolved = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
