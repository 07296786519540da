"""Player reports: standings, level and campaign coverage, and rivalries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from lapledger.functions.text import is_non_empty, map_level
from lapledger.league.catalog import get_distinct_campaign_maps
from lapledger.league.summaries import compute_map_leaders
from lapledger.operators.joins import cross_join_labels, skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.operators.ranks import with_rank
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint

CAMPAIGN_LEVELS = 5


def rank_players(scored: DataFrame) -> DataFrame:
    """Sum points per username and named campaign, adding the rank within the campaign and a global row number."""
    totals = (
        scored.where(is_non_empty("campaign"))
        .groupBy("campaign", "username")
        .agg(F.sum("points").alias("points"), count_distinct("map_id").alias("maps"))
    )
    ranked = with_rank(
        checkpoint(totals), ["campaign"], "points", "campaign_rank", descending=True
    )
    return with_global_row_number(
        ranked, [desc("points"), "username", "campaign"], "place"
    )


def compute_level_coverage(
    scored: DataFrame, catalog: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return points and played and unplayed map counts for every username at every catalog level."""
    keys = ["username", "map_level"]
    map_levels = catalog.select(map_level().alias("map_level"), "map_id")
    map_counts = map_levels.groupBy("map_level").agg(
        count_distinct("map_id").alias("maps")
    )
    totals = scored.groupBy(keys).agg(
        F.sum("points").alias("points"), count_distinct("map_id").alias("played")
    )
    grid = cross_join_labels(
        roster.select("username").distinct(), map_levels.select("map_level")
    )
    coverage = skew_join(
        grid.join(totals, keys, "left").fillna(0), map_counts, "map_level"
    )
    return coverage.selectExpr(*keys, "points", "played", "maps - played AS unplayed")


def compute_completion(times: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each player's played and missing maps per campaign, and rank those who played them all by total time."""
    maps = get_distinct_campaign_maps(catalog)
    map_counts = maps.groupBy("campaign").agg(count("*").alias("maps"))
    progress = (
        skew_join(times, skew_join(maps, map_counts, "campaign"), "map_id")
        .groupBy("campaign", col("account_id").alias("player_id"))
        .agg(
            expr("count(*) AS played"),
            expr("max(maps) - count(*) AS missing"),
            expr("sum(record_time) AS total_time"),
        )
    )
    with_finish_time = checkpoint(progress).withColumn(
        "finish_time", expr("if(missing = 0, total_time, NULL)")
    )
    return with_rank(
        with_finish_time, ["campaign"], "finish_time", "finisher_rank"
    ).drop("finish_time")


def compute_level_funnel(
    times: DataFrame, catalog: DataFrame, num_levels: int = CAMPAIGN_LEVELS
) -> DataFrame:
    """Count the players who drove each level of each campaign, and those who also drove every lower level.

    The levels a player drove in a campaign are encoded as a bitmask.
    """
    maps = (
        catalog.where(is_non_empty("campaign"))
        .select("campaign", "map_id", map_level().alias("map_level"))
        .where(col("map_level").between(0, num_levels - 1))
        .distinct()
    )
    bitmask_counts = (
        skew_join(times, maps, "map_id")
        .groupBy("campaign", "account_id")
        .agg(expr("bit_or(shiftleft(1L, int(map_level))) AS driven"))
        .groupBy("campaign", "driven")
        .agg(count("*").alias("accounts"))
    )
    funnel = (
        bitmask_counts.withColumn(
            "level", expr(f"explode(sequence(0, {num_levels - 1}))")
        )
        .groupBy("campaign", "level")
        .agg(
            expr("sum(accounts * getbit(driven, level)) AS players"),
            expr(
                "sum(if((~driven & (shiftleft(2L, level) - 1)) = 0, accounts, 0)) AS reached"
            ),
        )
    )
    retention_rate = "try_divide(reached, lag(reached) OVER (PARTITION BY campaign ORDER BY level)) AS kept_share"
    return funnel.selectExpr(
        "campaign", "bigint(level) AS map_level", "players", "reached", retention_rate
    )


def find_recurring_top_pairs(times: DataFrame, min_maps: int = 2) -> DataFrame:
    """Return the account pairs that rank first and second, in either order, on at least `min_maps` maps."""
    return (
        compute_map_leaders(times)
        .where("second_id IS NOT NULL")
        .selectExpr(
            "*",
            "least(leader_id, second_id) AS account_a",
            "greatest(leader_id, second_id) AS account_b",
        )
        .groupBy("account_a", "account_b")
        .agg(
            expr("count(*) AS maps"),
            expr("count_if(leader_id = account_a) AS a_leads"),
            expr("count_if(leader_id = account_b) AS b_leads"),
            expr("count_if(NOT untied) AS same_second"),
            expr("min(gap) AS closest_gap"),
        )
        .where(col("maps") >= min_maps)
    )


def player_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total points in each campaign they raced, ranked from highest to lowest."""
    return rank_players(League(spark, data_dir).scored_times)


def player_level_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's points and coverage at every difficulty level, including levels they never raced."""
    league = League(spark, data_dir)
    return compute_level_coverage(league.scored_times, league.catalog, league.roster)


def campaign_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's progress per campaign, with finishers ranked by total time."""
    league = League(spark, data_dir)
    return compute_completion(league.member_times, league.catalog)


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member drop-off by difficulty level for each campaign."""
    league = League(spark, data_dir)
    return compute_level_funnel(league.member_times, league.catalog)


def player_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of players who hold the top two places on multiple maps."""
    return find_recurring_top_pairs(League(spark, data_dir).times)
