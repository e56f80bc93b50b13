"""Connected components of an edge list, computed with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.materialize import materialize


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``lesser``.

    In each iteration, a node takes its smallest neighbour as its parent. That edge is redirected to
    the grandparent (pointer jumping, which halves every path), and the node's other edges are
    redirected to the parents of both endpoints. The edge count never grows, and high-degree nodes
    only go through aggregations and joins, both of which Spark distributes. Each iteration is
    materialized under ``checkpoint_dir``. A component's minimum node has no output row.
    """
    edges = materialize(edges.select("node", "lesser"), checkpoint_dir)
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("lesser").alias("parent")), checkpoint_dir
        )
        new_src = F.when(F.col("lesser") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("beyond", "lesser")
        updated_edges = (
            edges.join(parents, "node")
            .join(
                parents.selectExpr("node AS lesser", "parent AS beyond"),
                "lesser",
                "left",
            )
            .filter(new_src != new_dst)
            .select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("lesser"),
                F.expr("lesser <> parent OR beyond IS NOT NULL").alias("moved"),
            )
        )
        edges = materialize(updated_edges.distinct(), checkpoint_dir)
        if not edges.filter("moved").count():
            return edges.drop("moved")
