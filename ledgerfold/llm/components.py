"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.llm.grouping import salted_join
from ledgerfold.storage.scratch import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node id in its connected component.

    ``input_edges`` has two columns of node ids. Each iteration is materialized, and the number of iterations is
    logarithmic in the graph size.
    """
    pairs_df = input_edges.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _has_converged(edges):
        for step in (_small_star, _large_star):
            previous_edges = edges
            edges = materialize(step(edges).distinct())
            release(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = salted_join(edges, _min_neighbours(edges), ["node"], "root")
    return joined_df.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = salted_join(
        edges, _min_neighbours(edges).toDF("root", "least"), ["root"], "node", "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _has_converged(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "inline(array((node AS id, true AS is_leaf), (root AS id, false AS is_leaf)))"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        expr("any(is_leaf) AND count(*) > 1 AS is_inner")
    )
    return nodes_df.where("is_inner").count() == 0
