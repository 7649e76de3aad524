"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It takes about log n iterations even for one long chain, never adds edges, and finds each node's
minimum neighbour with an aggregate, so no task holds the adjacency list of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum node connected to it.

    ``undirected_edges`` has two columns of the same orderable type: the endpoints of each edge.
    """
    src, dst = (F.col(name) for name in undirected_edges.columns)
    directed_edges = undirected_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = materialize(directed_edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "components")
    roots = (
        edges.select("parent")
        .distinct()
        .select(F.col("parent").alias("node"), "parent")
    )
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it is smaller."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"])
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other parents to the node's minimum parent."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("has_parent")).union(
        edges.select("parent", F.lit(False))
    )
    not_converged = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
