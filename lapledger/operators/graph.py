"""Graph algorithms on edge lists with `source` and `target` columns. Each iteration is persisted to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lapledger.operators.joins import skew_join
from lapledger.operators.salting import prepartitioned
from lapledger.storage.folders import checkpoint, materialize


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank (`rank`) and in-degree (`links_in`) of every `node`. Duplicate edges all count.

    Rank mass lost to damping or dangling nodes is redistributed uniformly. Since ranks sum to 1, that mass is derived
    from the total propagated along edges.
    """
    edge_counts = edges.groupBy("source", "target").agg(count("*").alias("links"))
    out_degrees = edges.groupBy("source").agg(count("*").alias("degree"))
    weighted_edges = skew_join(edge_counts, out_degrees, "source").selectExpr(
        "source", "target", "links", "links / degree AS share"
    )
    contributions = checkpoint(
        nodes.selectExpr("node", "0D AS amount", "0L AS links_in")
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = contributions.selectExpr(
        "node AS source", "node AS target", "0L AS links", "0D AS share"
    )
    num_nodes = contributions.count()
    rank = lit(1 / max(num_nodes, 1))
    with prepartitioned(
        checkpoint(weighted_edges.unionByName(self_loops)), "source", salt_by="target"
    ) as join_edges:
        for _ in range(iterations if num_nodes else 0):
            contributions = checkpoint(
                join_edges(
                    contributions.select(expr("node AS source"), rank.alias("rank"))
                )
                .groupBy(expr("target AS node"))
                .agg(
                    expr("sum(rank * share) AS amount"), expr("sum(links) AS links_in")
                )
            )
            (propagated_mass,) = contributions.agg(F.sum("amount")).collect()[0]
            rank = col("amount") * damping + (1 - damping * propagated_mass) / num_nodes
    return contributions.select("node", "links_in", rank.alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated `node` with the smallest node in its `component`. Edges are treated as undirected.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of edges never grows, and a long chain takes a logarithmic number of iterations. Each iteration is
    materialized as a table so that its size is known. A checkpoint would propagate Spark's size estimate, which every
    self-join squares until query planning alone takes minutes.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    ).where("high <> low")
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    members = links.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        links.selectExpr("low AS node", "low AS component").distinct()
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    return (
        skew_join(links, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(links, _get_min_neighbours(links), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS busy"))
        .where("busy")
        .isEmpty()
    )


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from any origin to every reachable `node`. Edges need a positive `length`.

    Each iteration relaxes only the edges of nodes whose distance improved in the previous one, until convergence.
    """
    distances = checkpoint(
        origins.selectExpr("node", "0L AS distance", "true AS closer")
    )
    with prepartitioned(edges, "source", salt_by="target") as join_edges:
        while not distances.where("closer").isEmpty():
            frontier = distances.where("closer").selectExpr(
                "node AS source", "distance"
            )
            candidates = join_edges(frontier).selectExpr(
                "target AS node", "distance + length AS distance", "NULL AS before"
            )
            distances = checkpoint(
                distances.selectExpr("node", "distance", "distance AS before")
                .unionByName(candidates)
                .groupBy("node")
                .agg(
                    expr("min(distance) AS distance"),
                    expr("NOT min(distance) <=> min(before) AS closer"),
                )
            )
    return distances.drop("closer")
