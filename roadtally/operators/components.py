"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID reachable over undirected edges ``a``, ``b``.

    Every node points to a parent whose ID is no greater than its own. In each iteration a node adopts the minimum
    grandparent among its neighbours and also propagates it to its previous parent, so the algorithm converges in a
    logarithmic number of iterations (FastSV; Zhang, Azad and Hu, 2020).
    """
    adjacency_df = materialize(
        edges_df.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        ).distinct()
    )
    parents_df = materialize(
        adjacency_df.groupBy("node").agg(F.min("neighbour").alias("parent"))
    )
    while True:
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        ancestors_df = parents_df.selectExpr("node AS neighbour", "parent").join(
            grandparents_df, "parent"
        )
        candidate_parents_df = (
            adjacency_df.join(ancestors_df, "neighbour")
            .groupBy("node")
            .agg(
                F.expr("min(grandparent) AS lowest"),
                F.expr("min(parent) FILTER (WHERE node = neighbour) AS old"),
            )
            .selectExpr(
                "stack(2, node, old, old, NULL) AS (offered_to, before)", "lowest"
            )
        )
        parents_df = materialize(
            candidate_parents_df.groupBy(F.expr("offered_to AS node")).agg(
                F.expr("min(lowest) AS parent"),
                F.expr("min(lowest) < min(before) AS moved"),
            )
        )
        if parents_df.filter("moved").isEmpty():
            return parents_df.selectExpr("node", "parent AS component")
