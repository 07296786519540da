"""Map recommendations based on the order in which players first drive maps.

Maps that are often played consecutively are clustered hierarchically into series. Each map in an account's history
adds a recency-weighted affinity to the series containing it. That affinity is then distributed over the maps in the
series in proportion to their player counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, element_at, expr

from lapledger.league.records import PERSONAL_BEST_KEY
from lapledger.operators.codes import IdCodes
from lapledger.operators.graph import connected_components
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_group_row_number, top_k
from lapledger.plans.league import League
from lapledger.session import get_static_partition_count
from lapledger.storage.folders import checkpoint, materialize

SERIES_LEVELS = 3
# Each coarser series level is down-weighted by this factor, as it says less about a player's preferences.
LEVEL_DISCOUNT = 4
LEVELS = range(SERIES_LEVELS + 1)
# Page size for looking up maps in a series' popularity ranking.
RANKS_PER_PAGE = 32


def get_first_visits(records: DataFrame) -> DataFrame:
    """Return the time at which each account first drove each map."""
    return records.groupBy(PERSONAL_BEST_KEY).agg(
        F.min("driven_at").alias("first_driven")
    )


def cluster_maps_into_series(
    histories: DataFrame, num_levels: int = SERIES_LEVELS
) -> DataFrame:
    """Return each map's `players` count and its `series` at each level. `maps_ago` is 0 for an account's newest map.

    At each level, every series is merged with the neighbour that has the highest normalized transition count. A
    final root level contains all maps.
    """
    next_maps = histories.selectExpr(
        "account_id", "maps_ago + 1 AS maps_ago", "map_id AS next_map"
    )
    edges = histories.join(next_maps, ["account_id", "maps_ago"])
    edges = edges.selectExpr("map_id AS source", "next_map AS target", "1L AS moves")
    maps = (
        histories.groupBy("map_id")
        .agg(count("*").alias("players"))
        .withColumn("series", array("map_id"))
    )
    for _ in range(num_levels):
        undirected = edges.selectExpr(
            "least(source, target) AS source",
            "greatest(source, target) AS target",
            "moves",
        )
        grouped_edges = undirected.where("source <> target").groupBy("source", "target")
        edges = materialize(grouped_edges.agg(F.sum("moves").alias("moves")))
        transitions = edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "moves"
        )
        degrees = transitions.groupBy("target").agg(F.sum("moves").alias("traffic"))
        nearest = expr("max(struct(moves / sqrt(traffic), target)).target AS target")
        components = connected_components(
            skew_join(transitions, degrees, "target").groupBy("source").agg(nearest)
        )
        for endpoint in ("source", "target"):
            edges = (
                skew_join(edges, components.toDF(endpoint, "joined"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("joined", endpoint)
            )
        maps = skew_join(
            maps.withColumn("node", element_at("series", -1)),
            components,
            "node",
            "left",
        )
        maps = maps.selectExpr(
            "map_id",
            "players",
            "array_append(series, coalesce(component, node)) AS series",
        )
    levels_expr = f"posexplode(array_append(slice(series, 2, {num_levels}), NULL)) AS (level, series)"
    return maps.selectExpr("map_id", "players", levels_expr)


def _explode_levels(df: DataFrame) -> DataFrame:
    """Unpivot the `_rank_maps_by_popularity` columns into one row per `level`, with its `series` and `place`."""
    stack_args = ", ".join(
        f"{level}, series_{level}, place_{level}" for level in LEVELS
    )
    return df.selectExpr(
        "*", f"stack({len(LEVELS)}, {stack_args}) AS (level, series, place)"
    )


def _rank_maps_by_popularity(memberships: DataFrame) -> DataFrame:
    """Return one row per map with its `series_N`, popularity rank `place_N` and series total `all_players_N` per level."""
    series_keys = ["level", "series"]
    ranked = with_group_row_number(
        memberships, series_keys, [desc("players"), "map_id"], "place"
    )
    ranked = skew_join(
        ranked,
        memberships.groupBy(series_keys).agg(F.sum("players").alias("all_players")),
        series_keys,
    )
    pivot_template = "max({0}) FILTER (WHERE level = {1}) AS {0}_{1}"
    pivot_cols = (
        expr(pivot_template.format(name, level))
        for name in ("series", "place", "all_players")
        for level in LEVELS
    )
    return ranked.groupBy("map_id", "players").agg(*pivot_cols)


def _find_candidate_ranks(driven_maps: DataFrame, picks: int) -> DataFrame:
    """Find the top `picks` ranks (`places`) that each account has not driven in each series.

    Also returns the account's affinity (`taste_N`) for that series and its ancestors.
    """
    # Affinities and scores are integers, so their sums do not depend on row order and ties are deterministic.
    affinity_template = "sum(ceil(1e12 / pow(maps_ago + 1, 2))) OVER (PARTITION BY account_id, series_{0}) AS taste_{0}"
    affinity_cols = (
        expr(f"max(if(level <= {level}, taste_{level}, 0)) AS taste_{level}")
        for level in LEVELS
    )
    ranks_expr = f"slice(array_except(sequence(0L, count(*) + {picks - 1}), collect_list(place)), 1, {picks}) AS places"
    by_account = driven_maps.repartition(
        get_static_partition_count(driven_maps.sparkSession), "account_id"
    )
    weighted = _explode_levels(
        by_account.selectExpr("*", *map(affinity_template.format, LEVELS))
    )
    return weighted.groupBy("account_id", "level", "series").agg(
        *affinity_cols, expr(ranks_expr)
    )


def recommend(visits: DataFrame, accounts: DataFrame, picks: int = 10) -> DataFrame:
    """Return the `picks` highest-scoring maps that each account has not driven.

    Series are nested, so a map's full score is available in the smallest of its series that the account has driven
    in, and it can only be recommended if it is among that series' `picks` most popular undriven maps. Each series
    therefore scores only those candidates, which avoids a cross join with the catalog. A coarser series yields at
    most a partial score.
    """
    numbered = with_group_row_number(
        visits, ["account_id"], [desc("first_driven"), desc("map_id")], "maps_ago"
    )
    histories = materialize(numbered.select("account_id", "map_id", "maps_ago"))
    maps = materialize(
        _rank_maps_by_popularity(materialize(cluster_maps_into_series(histories)))
    )
    pages = _explode_levels(maps).groupBy(
        "level", "series", expr(f"place div {RANKS_PER_PAGE} AS page")
    )
    total_cols = (
        expr(f"max(all_players_{level}) AS all_players_{level}") for level in LEVELS
    )
    pages = pages.agg(
        expr("collect_list(struct(place, map_id, players)) AS chart"), *total_cols
    )
    driven_maps = skew_join(
        skew_join(histories, accounts.select("account_id"), "account_id", "left_semi"),
        maps,
        "map_id",
    )
    page_col = expr(
        f"explode(array_distinct(transform(places, place -> place div {RANKS_PER_PAGE})))"
    )
    candidate_pages = skew_join(
        _find_candidate_ranks(driven_maps, picks).withColumn("page", page_col),
        pages,
        ["level", "series", "page"],
    )
    score_template = "ceil(taste_{0} * (players / all_players_{0}) / pow({1}, {0}))"
    score_expr = " + ".join(
        score_template.format(level, LEVEL_DISCOUNT) for level in LEVELS
    )
    candidates = (
        candidate_pages.selectExpr("*", "inline(chart)")
        .where("array_contains(places, place)")
        .selectExpr(*PERSONAL_BEST_KEY, f"{score_expr} AS score")
        .repartition(get_static_partition_count(visits.sparkSession), "account_id")
        .groupBy(PERSONAL_BEST_KEY)
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top_k(
        candidates, ["account_id"], [desc("score"), "map_id"], picks, "pick"
    )
    return top_candidates.select("account_id", "pick", "map_id")


def backtest_recommendations(records: DataFrame, min_maps: int = 5) -> DataFrame:
    """Hold out the newest map of each account with at least `min_maps` maps, and return it with the recommendations."""
    codes = IdCodes.covering(records)
    visits = checkpoint(
        codes.to_ranks(get_first_visits(codes.encode(records)), "map_id")
    )
    holdout = checkpoint(
        visits.groupBy("account_id")
        .agg(
            expr("max(struct(first_driven, map_id)).map_id AS map_id"),
            count("*").alias("maps"),
        )
        .where(col("maps") >= min_maps)
    )
    recommendations = codes.from_ranks(
        recommend(visits.join(holdout, PERSONAL_BEST_KEY, "left_anti"), holdout),
        "map_id",
    )
    labels = holdout.selectExpr(
        "account_id", "account_id AS account", "map_id AS held_out_map"
    )
    decoded = recommendations.join(
        codes.decode(codes.from_ranks(labels, "held_out_map"), "account"), "account_id"
    )
    return decoded.selectExpr("account AS account_id", "pick", "map_id", "held_out_map")


def recommend_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new maps for each regular player, alongside the held-out map they actually played next."""
    return backtest_recommendations(League(spark, data_dir).records)
