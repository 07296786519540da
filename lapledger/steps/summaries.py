"""Intermediate steps in aggregating points into the map summary and the standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lapledger.league import standings, summaries
from lapledger.operators.ordering import with_global_row_number
from lapledger.plans.league import League, campaign_stats, map_stats


def _build_leaderboards(league: League) -> DataFrame:
    return summaries.merge_leaderboards_by_name(league.entries, league.catalog)


def front_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two leaderboard entries for each map name."""
    top_two_df = _build_leaderboards(League(spark, data_dir)).selectExpr(
        "map_name", "posexplode(heads) AS (ahead, head)"
    )
    return top_two_df.selectExpr(
        "map_name",
        "ahead + 1L AS position",
        "head.map_id",
        "head.username",
        "head.record_time",
        "head.points",
    )


def points_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points awarded for each map name, in finishing order."""
    return _build_leaderboards(League(spark, data_dir)).drop("heads")


def played_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for each played map name, before the join to the catalog."""
    return summaries.summarize_played_maps(_build_leaderboards(League(spark, data_dir)))


def leading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked record for each played map name."""
    played_df = played_maps(spark, data_dir)
    return played_df.select(
        "map_name", "campaign", "username", "best_time", "record_medal", "points"
    )


def contested_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each played map name has more than one record."""
    return played_maps(spark, data_dir).select("map_name", "multi_user")


def runners_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runner-up for each played map name and the gap to the leader in milliseconds."""
    return played_maps(spark, data_dir).select("map_name", "second_user", "gap")


def outright_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the leader of each played map name has more points than the runner-up."""
    return played_maps(spark, data_dir).select("map_name", "username", "untied")


def catalog_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog row with its summary columns, which are all null for unplayed maps."""
    league = League(spark, data_dir)
    return summaries.add_unplayed_maps(
        summaries.summarize_played_maps(_build_leaderboards(league)), league.catalog
    )


def summary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string columns of the map summary. Missing values are empty strings."""
    summary_df = map_stats(spark, data_dir)
    return summary_df.select(
        [name for name, dtype in summary_df.dtypes if dtype == "string"]
    )


def summary_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer metrics and boolean flags of the map summary, which are null for unplayed maps."""
    return map_stats(spark, data_dir).drop("username", "second_user", "points_str")


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total points for every campaign they raced in, including totals of 0."""
    return standings.sum_player_points(League(spark, data_dir).scored_times)


def highest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players' campaign totals with a global row number, ordered by points descending."""
    return with_global_row_number(
        campaign_totals(spark, data_dir),
        [desc("points"), "username", "campaign"],
        "place",
    )


def member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's standings points summed over all campaigns, or 0 if the player never scored."""
    league = League(spark, data_dir)
    totals_df = (
        standings.player_totals(league.scored_times)
        .groupBy("username")
        .agg(F.sum("points").alias("points"))
    )
    return league.roster.join(totals_df, "username", "left").fillna({"points": 0})


def team_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player totals for every campaign and team. Name and points are null if no team member raced."""
    league = League(spark, data_dir)
    player_totals_df = standings.join_totals_to_teams(
        standings.sum_player_points(league.scored_times), league.roster
    )
    return standings.build_standings_grid(league.catalog, league.roster).join(
        player_totals_df, ["campaign", "team"], "left"
    )


def team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for every campaign and team, or 0 if the team did not score."""
    return campaign_stats(spark, data_dir).select("campaign", "team", "points")


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MVP of every team that scored in a campaign."""
    league = League(spark, data_dir)
    return standings.aggregate_team_totals(
        standings.player_totals(league.scored_times), league.roster
    ).drop("points")


def standings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every campaign and team pair that must appear in the standings."""
    league = League(spark, data_dir)
    return standings.build_standings_grid(league.catalog, league.roster)


def published_mvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MVP for each standings row, left blank if the team has no points."""
    return campaign_stats(spark, data_dir).select("campaign", "team", "mvp")
