"""Opponent-adjusted ratings: Bradley-Terry strengths for teams and Elo ratings for players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from lapledger.functions.instants import utc_month
from lapledger.functions.integers import to_whole_seconds
from lapledger.league.catalog import get_distinct_campaign_maps
from lapledger.league.roster import get_account_teams
from lapledger.league.scoring import aggregate_by_second
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint, materialize

INITIAL_RATING = 1500.0
# A rating difference of this many points corresponds to 10:1 odds.
RATING_SCALE = 400
# Maximum rating change in one month.
MONTHLY_K_FACTOR = 100


def aggregate_head_to_head(
    times: DataFrame, catalog: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count `games` (one per shared map) and `wins` per campaign, team and opponent. A draw counts as half a win."""
    team_bests = (
        skew_join(times, get_account_teams(roster), "account_id")
        .groupBy("map_id", "team")
        .agg(F.min(to_whole_seconds()).alias("second"))
    )
    # Each array has one entry per team, so its size does not grow with the number of players on the map.
    lineups = team_bests.groupBy("map_id").agg(
        expr("collect_list(struct(team, second)) AS lineup")
    )
    return (
        skew_join(get_distinct_campaign_maps(catalog), lineups, "map_id")
        .selectExpr("campaign", "lineup", "inline(lineup)")
        .selectExpr(
            "campaign", "team", "second", "inline(lineup) AS (opponent, their_second)"
        )
        .where("team <> opponent")
        .groupBy("campaign", "team", "opponent")
        .agg(
            expr("count(*) AS games"),
            expr("sum(sign(their_second - second) + 1) / 2 AS wins"),
        )
    )


def fit_strengths(head_to_head: DataFrame, iterations: int = 50) -> DataFrame:
    """Fit Bradley-Terry team strengths per campaign.

    A prior of one draw against a team of strength 1 keeps the estimates finite. A campaign's team-by-team result
    matrix fits in one row, so all iterations run in a single expression.
    """
    campaign_results = (
        head_to_head.withColumn(
            "seat",
            expr("dense_rank() OVER (PARTITION BY campaign ORDER BY opponent) - 1"),
        )
        .groupBy("campaign", "team")
        .agg(
            expr("sum(games) AS games"),
            expr("sum(wins) AS wins"),
            expr("sort_array(collect_list(struct(seat, games))) AS meetings"),
        )
        .groupBy("campaign")
        .agg(
            expr(
                "sort_array(collect_list(struct(team, games, wins, meetings))) AS sides"
            )
        )
    )
    denominator = "aggregate(side.meetings, 1 / (s[own] + 1), (total, met) -> total + met.games / (s[own] + s[met.seat]))"
    update_expr = f"transform(sides, (side, own) -> (side.wins + 0.5) / {denominator})"
    fit_expr = f"aggregate(sequence(1, {iterations}), transform(sides, side -> 1D), (s, iteration) -> {update_expr})"
    return (
        campaign_results.withColumn("strengths", expr(fit_expr))
        .selectExpr(
            "campaign", "inline(arrays_zip(sides, strengths)) AS (side, strength)"
        )
        .select("campaign", "side.team", "side.games", "side.wins", "strength")
    )


def compute_monthly_results(records: DataFrame) -> DataFrame:
    """Compute each account's `result` per month and map: the fraction of opponents it beat, with ties as half.

    Maps with only one entrant in a month are excluded for that month.
    """
    contest_keys = ["month", "map_id"]
    monthly_bests = records.groupBy(
        utc_month("driven_at").alias("month"), "map_id", "account_id"
    ).agg(F.min("record_time").alias("record_time"))
    results = (
        aggregate_by_second(monthly_bests, contest_keys)
        .where("field > 1")
        .selectExpr(
            *contest_keys,
            "second",
            "(field - ahead - (tied + 1) / 2) / (field - 1) AS result",
        )
    )
    scored = skew_join(
        monthly_bests.withColumn("second", to_whole_seconds()),
        results,
        [*contest_keys, "second"],
    )
    return scored.select("map_id", "account_id", "result", "month")


def update_monthly_ratings(ratings: DataFrame, results: DataFrame) -> DataFrame:
    """Apply one month's results to the Elo ratings, comparing each entrant with its opponents' mean rating."""
    entrants = skew_join(results, ratings.select("account_id", "rating"), "account_id")
    map_totals = entrants.groupBy("map_id").agg(
        F.sum("rating").alias("field_rating"), count("*").alias("field")
    )
    expected = f"1 / (1 + pow(10, ((field_rating - rating) / (field - 1) - rating) / {RATING_SCALE}))"
    residuals = skew_join(entrants, map_totals, "map_id").selectExpr(
        "account_id", f"result - {expected} AS surprise"
    )
    return (
        ratings.unionByName(residuals, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            expr("max(contests) + count(surprise) AS contests"),
            expr(
                f"max(rating) + {MONTHLY_K_FACTOR} * coalesce(avg(surprise), 0) AS rating"
            ),
            expr("max(peak) AS peak"),
        )
        .withColumn("peak", greatest("peak", "rating"))
    )


def compute_season_ratings(records: DataFrame) -> DataFrame:
    """Compute each entrant's final and peak rating.

    Results are partitioned by month, so each iteration reads only its own partition.
    """
    results = materialize(compute_monthly_results(records), "month")
    defaults = {
        "contests": lit(0).cast("bigint"),
        "rating": lit(INITIAL_RATING),
        "peak": lit(INITIAL_RATING),
    }
    ratings = checkpoint(results.select("account_id").distinct().withColumns(defaults))
    # Each month depends on the previous month's ratings. Only the list of months is collected to the driver.
    for (month,) in sorted(results.select("month").distinct().collect()):
        ratings = checkpoint(
            update_monthly_ratings(ratings, results.where(col("month") == month))
        )
    return ratings


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's opponent-adjusted strength per campaign from its per-map results."""
    league = League(spark, data_dir)
    return fit_strengths(
        aggregate_head_to_head(league.times, league.catalog, league.roster)
    )


def monthly_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating, updated monthly from their results against the other players on each map."""
    return compute_season_ratings(League(spark, data_dir).records)
