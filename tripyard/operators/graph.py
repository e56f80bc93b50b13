"""Graph algorithms implemented as iterative joins on a directed edge list (``src``, ``dst``).

Each algorithm runs to convergence regardless of path length. Intermediate results are materialized
to shared storage, which truncates lineage and protects against executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.operators.materialize import materialize
from tripyard.sources.literal import create_literal_df

# Number of PageRank iterations batched into one Spark plan.
_WALK_STEPS = 8

# Transition tables up to this many rows are broadcast once per batch. Larger ones are shuffled.
_MAX_BROADCAST_TRANSITIONS = 500_000


def breadth_first_search(edges: DataFrame, start: int) -> DataFrame:
    """Return each ``node`` reachable from ``start`` with its minimum ``hops``.

    ``previous`` is the node's smallest predecessor on a shortest path.
    """
    spark = edges.sparkSession
    folder = storage.create_scratch_folder(spark, "graph")
    edges = materialize(edges.select("src", "dst"), folder)
    visited = create_literal_df(
        spark, [(start, 0, None)], "node bigint, hops int, previous bigint"
    )
    frontier, hops = visited, 0
    while not frontier.isEmpty():
        hops += 1
        new_nodes = (
            edges.join(frontier.selectExpr("node AS src"), "src", "left_semi")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("src").alias("previous"))
            .join(visited, "node", "left_anti")
        )
        visited = materialize(visited.unionByName(new_nodes), folder)
        frontier = visited.filter(F.col("hops") == hops)
    return visited


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for every connected pair of distinct nodes.

    ``legs`` is the fewest edges on a path with that cost. Edges must have a positive integer
    ``cost``. Each iteration extends only the paths improved by the previous one.
    """
    folder = storage.create_scratch_folder(edges.sparkSession, "graph")
    direct_paths = edges.filter("src <> dst").select("src", "dst", "cost")
    best_paths = materialize(
        direct_paths.selectExpr("*", "1 AS legs", "true AS fresh"), folder
    )
    next_edges = best_paths.selectExpr("src AS dst", "dst AS next", "cost AS more")
    while not best_paths.filter("fresh").isEmpty():
        extended_paths = (
            best_paths.filter("fresh")
            .join(next_edges, "dst")
            .filter("src <> next")
            .selectExpr(
                "src", "next AS dst", "cost + more AS cost", "legs + 1 AS legs", "fresh"
            )
        )
        candidates = best_paths.withColumn("fresh", F.lit(False)).unionByName(
            extended_paths
        )
        sort_key = F.expr("2 * cost + int(fresh)")
        best_paths = materialize(
            candidates.groupBy("src", "dst").agg(
                F.min("cost").alias("cost"),
                F.min_by("legs", sort_key).alias("legs"),
                F.min_by("fresh", sort_key).alias("fresh"),
            ),
            folder,
        )
    return best_paths.drop("fresh")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the normalized PageRank (``rank``) of each ``node``, weighting edges by ``weight``.

    The walk teleports to a random node with probability ``1 - damping``, and always from dangling
    nodes. Teleport mass is computed once per batch of iterations, so each batch is a single Spark
    plan. This changes the scale of the limit but not the normalized ranks. Iteration stops when a
    batch changes the ranks by less than ``tolerance`` in relative L1 norm.
    """
    folder = storage.create_scratch_folder(edges.sparkSession, "graph")
    nodes = materialize(
        edges.selectExpr("stack(2, src, weight, dst, 0 * weight) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"), F.count("*").alias("ends")),
        folder,
    )
    num_nodes, num_non_dangling, total_degree = nodes.selectExpr(
        "count(*)", "count_if(outgoing > 0)", "sum(ends)"
    ).first()
    if num_nodes == 0:
        return nodes.selectExpr("node", "0D AS rank")

    # Zero-probability self-loops keep nodes without incoming edges from being dropped.
    transitions = materialize(
        edges.join(nodes.withColumnRenamed("node", "src"), "src")
        .selectExpr("src AS node", "dst", f"{damping}D * weight / outgoing AS chance")
        .union(nodes.selectExpr("node", "node", "0D")),
        folder,
    )
    if total_degree // 2 + num_nodes <= _MAX_BROADCAST_TRANSITIONS:
        transitions = F.broadcast(transitions)

    ranks = nodes.withColumn("rank", F.lit(1 / num_nodes))
    total_mass = 1.0
    edge_mass = damping * num_non_dangling / num_nodes
    while True:
        rank_expr = F.expr(
            f"{(total_mass - edge_mass) / num_nodes}D + sum(rank * chance) AS rank"
        )
        new_ranks = ranks
        for _step in range(_WALK_STEPS):
            new_ranks = (
                new_ranks.join(transitions, "node")
                .groupBy(F.expr("dst AS node"))
                .agg(rank_expr)
            )
        ranks = materialize(
            new_ranks.join(
                ranks.selectExpr("node", "outgoing", "rank AS before"), "node"
            ),
            folder,
        )
        total_mass, edge_mass, delta = ranks.selectExpr(
            "sum(rank)",
            f"{damping}D * sum(if(outgoing > 0, rank, 0))",
            "sum(abs(rank - before))",
        ).first()
        if delta < tolerance * total_mass:
            return ranks.select("node", (F.col("rank") / total_mass).alias("rank"))


def functional_graph_components(pointers: DataFrame) -> DataFrame:
    """Find the connected components of a graph where each ``node`` has at most one ``target``.

    Every target must also be a node. Returns ``node``, ``component`` (the component's smallest
    node) and ``size``.

    Every path in a component leads to its single cycle. Pointer jumping doubles the lookahead on
    each iteration, so after log2(n) iterations every node points into its cycle, and every node on
    the cycle has recorded the cycle's smallest node.
    """
    folder = storage.create_scratch_folder(pointers.sparkSession, "graph")
    state = materialize(
        pointers.selectExpr(
            "node", "coalesce(target, node) AS ahead", "node AS least_seen"
        ),
        folder,
    )

    def join_successors(nodes: DataFrame) -> DataFrame:
        successors = nodes.selectExpr(
            "node AS ahead", "ahead AS beyond", "least_seen AS seen_there"
        )
        return nodes.join(successors, "ahead")

    for _step in range(state.count().bit_length()):
        next_state = join_successors(state).selectExpr(
            "node", "beyond AS ahead", "least(least_seen, seen_there) AS least_seen"
        )
        state = materialize(next_state, folder)

    members = join_successors(state).selectExpr("node", "seen_there AS cycle")
    components = materialize(
        members.groupBy("cycle").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        ),
        folder,
    )
    return members.join(components, "cycle").drop("cycle")
