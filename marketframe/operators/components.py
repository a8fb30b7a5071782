"""Connected components using the alternating star contraction of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.skew import find_hot_keys, is_broadcastable, salted_join
from marketframe.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a smaller `parent`.

    Root nodes are omitted from the output. A chain converges in a logarithmic number of iterations,
    and the edge count never grows. Each iteration is materialized, so losing an executor only
    recomputes that iteration.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = {} if is_broadcastable(edges) else find_hot_keys(edges, "node")
        edges = materialize(_link_to_min_parent(_link_to_grandparents(edges), hot_keys))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", "node", "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _link_to_min_parent(edges: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    joined = salted_join(edges, _min_parents(edges), "node", "parent", hot=hot_keys)
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "name")
    parent_count = F.count_if(F.col("role") == "node")
    nodes = endpoints.groupBy("name").agg(
        ((parent_count > 0) & (F.count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()
