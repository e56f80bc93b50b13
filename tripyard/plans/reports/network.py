"""Graph analytics on trips, with locations as nodes and observed routes as edges.

Trips are aggregated to one row per route in a single pass. All further processing uses that edge
list, whose size does not depend on the number of trips. Location ids do not need a match in the
zone lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import graph
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.plans.reports.demand import compute_route_duration_percentiles
from tripyard.plans.reports.questions import ORIGIN_ID
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import read_trips

_EDGE_COLUMN_MAPPING = {PICKUP: "src", DROPOFF: "dst"}


def find_reachable_locations(
    trips: DataFrame, origin_id: int = ORIGIN_ID, min_share: float = 0.01
) -> DataFrame:
    """Return the locations reachable from ``origin_id`` via frequent routes, with hop counts.

    A route is frequent if it has at least ``min_share`` of its source's outbound trips.
    """
    edges = _build_route_edges(trips).filter("src <> dst")
    outbound_totals = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    frequent_edges = edges.join(outbound_totals, "src").filter(
        F.expr("weight / leaving") >= min_share
    )
    reachable_nodes = graph.breadth_first_search(frequent_edges, origin_id)
    return reachable_nodes.withColumnsRenamed(
        {"node": "locationid", "previous": "previous_id"}
    )


def find_fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, using each route's median duration as its cost."""
    edges = compute_route_duration_percentiles(trips).withColumnsRenamed(
        {**_EDGE_COLUMN_MAPPING, "median_seconds": "cost"}
    )
    column_mapping = {"src": "from_id", "dst": "to_id", "cost": "path_seconds"}
    return graph.shortest_paths(edges).withColumnsRenamed(column_mapping)


def rank_by_flow(trips: DataFrame) -> DataFrame:
    """Compute each location's trip-weighted PageRank, with departure and arrival counts."""
    edges = materialize(_build_route_edges(trips))
    node_traffic = (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, coming)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("departures"), F.sum("coming").alias("arrivals"))
    )
    ranked_nodes = graph.page_rank(edges).join(node_traffic, "node")
    return ranked_nodes.withColumnsRenamed({"node": "locationid", "rank": "flow_rank"})


def find_catchment_areas(trips: DataFrame) -> DataFrame:
    """Link each location to its most frequent destination and return the connected components."""
    top_destinations = materialize(
        _build_route_edges(trips)
        .filter("src <> dst")
        .selectExpr(
            "stack(2, src, dst, weight, dst, NULL, 0L) AS (node, target, weight)"
        )
        .groupBy("node")
        .agg(F.expr("min_by(target, struct(-weight, target))").alias("target"))
    )
    return top_destinations.join(
        graph.functional_graph_components(top_destinations), "node"
    ).selectExpr(
        "node AS locationid",
        "target AS main_destination",
        "component AS catchment_id",
        "size AS catchment_size",
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per route, with its trip count as ``weight``."""
    valid_trips = trips.withColumnsRenamed(_EDGE_COLUMN_MAPPING).dropna(
        subset=["src", "dst"]
    )
    return valid_trips.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def zone_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations reachable from location 74 via frequent green routes."""
    return find_reachable_locations(read_trips(spark, data_dir, GREEN))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow taxi travel-time matrix, including location pairs with no direct trips."""
    return find_fastest_paths(read_trips(spark, data_dir, YELLOW))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's PageRank in the yellow trip graph."""
    return rank_by_flow(read_trips(spark, data_dir, YELLOW))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catchment areas for green trips."""
    return find_catchment_areas(read_trips(spark, data_dir, GREEN))
