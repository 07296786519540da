"""Graph analysis of accounts linked by adjacent leaderboard positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from lapledger.league.summaries import compute_map_leaders
from lapledger.operators.graph import (
    connected_components,
    page_rank,
    shortest_distances,
)
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.plans.league import League
from lapledger.reports.maps import LEADERBOARD_ORDER
from lapledger.storage.folders import checkpoint

PRESTIGE_ITERATIONS = 20
STRIDES = tuple(4**power for power in range(16))


def index_leaderboard_rows(times: DataFrame) -> DataFrame:
    """Add `line`, a global row number across all leaderboards."""
    return with_global_row_number(times, LEADERBOARD_ORDER, "line")


def build_stride_edges(
    indexed_times: DataFrame, strides: Sequence[int] = (1,)
) -> DataFrame:
    """Build edges from an account to the one `length` places behind it on a map. A stride of n starts at every nth row."""
    start_rows = indexed_times.withColumn("length", explode(lit(list(strides)))).where(
        "line % length = 0"
    )
    sources = start_rows.selectExpr(
        "map_id", "line + length AS line", "account_id AS source", "length"
    )
    targets = indexed_times.selectExpr("map_id", "line", "account_id AS target")
    return sources.join(targets, ["map_id", "line"]).select(
        "source", "target", "length"
    )


def prestige(times: DataFrame, iterations: int = PRESTIGE_ITERATIONS) -> DataFrame:
    """Compute each account's PageRank, with an edge from every personal best to the account directly ahead of it."""
    indexed_times = index_leaderboard_rows(times)
    edges = build_stride_edges(indexed_times).selectExpr(
        "target AS source", "source AS target"
    )
    ranks = page_rank(
        indexed_times.selectExpr("account_id AS node").distinct(), edges, iterations
    )
    return ranks.selectExpr("node AS account_id", "links_in", "rank AS prestige")


def find_rivalry_components(times: DataFrame) -> DataFrame:
    """Find the connected components of the leader/runner-up graph, and count each account's direct rivals."""
    top_pairs = compute_map_leaders(times).where("second_id IS NOT NULL")
    symmetric_edges_expr = (
        "stack(2, leader_id, second_id, second_id, leader_id) AS (source, target)"
    )
    edges = checkpoint(top_pairs.selectExpr(symmetric_edges_expr).distinct())
    components = connected_components(edges).selectExpr(
        "node AS account_id", "component AS group_id"
    )
    rival_counts = edges.groupBy(col("source").alias("account_id")).agg(
        count("*").alias("rivals")
    )
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    joined = skew_join(
        components.join(rival_counts, "account_id"), component_sizes, "group_id"
    )
    return joined.select("account_id", "group_id", "group_size", "rivals")


def compute_champion_distances(times: DataFrame) -> DataFrame:
    """Compute each reachable account's shortest-path distance from the account with the most wins, and its predecessor.

    Each hop moves one place down a leaderboard, so a large leaderboard forms a long chain. Shortcut edges with longer
    strides preserve distances and add a third more edges, but let the search cross it in O(log n) iterations.
    """
    indexed_times = index_leaderboard_rows(times)
    win_counts = (
        compute_map_leaders(indexed_times)
        .groupBy(col("leader_id").alias("node"))
        .count()
    )
    champion = win_counts.orderBy(desc("count"), "node").limit(1)
    edges = checkpoint(
        build_stride_edges(indexed_times, STRIDES)
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )
    distances = shortest_distances(champion, edges)
    next_hops = distances.selectExpr("node AS source", "distance + 1 AS hops")
    predecessors = (
        skew_join(edges.where("length = 1"), next_hops, "source")
        .groupBy(col("target").alias("account_id"), "hops")
        .agg(F.min("source").alias("via_id"))
    )
    return distances.selectExpr("node AS account_id", "distance AS hops").join(
        predecessors, ["account_id", "hops"], "left"
    )


def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players by whom they finish ahead of, so that beating strong players counts for more."""
    league = League(spark, data_dir)
    codes = league.record_codes
    return codes.from_ranks(
        prestige(codes.to_ranks(league.coded_times(codes), "account_id")), "account_id"
    )


def rivalry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players who are connected through leader/runner-up rivalries."""
    return find_rivalry_components(League(spark, data_dir).times)


def beat_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of next-place hops from the champion to each player."""
    return compute_champion_distances(League(spark, data_dir).times)
