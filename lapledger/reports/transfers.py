"""Transfer reports: team membership history and its effect on team points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode_outer

from lapledger.functions.text import is_non_empty
from lapledger.league.membership import build_membership_intervals, build_team_timeline
from lapledger.operators.ordering import as_of_join
from lapledger.plans.league import League
from lapledger.plans.merges import merge_team_edits
from lapledger.reports.outlook import compare_totals, team_points_by_map
from lapledger.storage.folders import resolve_output_folder, overwrite_parquet


def attribute_points_to_teams(scored: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate records, points and players by campaign and the player's team as of each record ('' if none)."""
    records = scored.where(is_non_empty("campaign")).selectExpr(
        "campaign", "map_id", "username", "timestamp AS instant", "points"
    )
    with_teams = as_of_join(
        records.distinct(), timeline, ["username"], "instant", "teams"
    )
    return (
        with_teams.withColumn("team", explode_outer("teams"))
        .fillna({"team": ""})
        .groupBy("campaign", "team")
        .agg(
            count("*").alias("records"),
            F.sum("points").alias("points"),
            count_distinct("username").alias("players"),
        )
    )


def _build_team_timeline(league: League) -> DataFrame:
    return build_team_timeline(league.table("team_list"), league.table("team_edits"))


def team_membership_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each player's team membership intervals to Parquet."""
    intervals = build_membership_intervals(
        _build_team_timeline(League(spark, data_dir))
    )
    return overwrite_parquet(
        intervals, resolve_output_folder(spark, out, "memberships")
    )


def points_by_team_at_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each record's points to the team its player belonged to at the time of the drive."""
    league = League(spark, data_dir)
    return attribute_points_to_teams(league.scored(), _build_team_timeline(league))


def standings_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team points and ranks with and without the pending team list edits."""
    league = League(spark, data_dir)
    edited_league = League(
        spark,
        data_dir,
        inputs={"team_list": merge_team_edits(spark, data_dir).drop("edit_id")},
    )
    return compare_totals(
        *(
            team_points_by_map(scenario.scored_times, scenario.roster)
            for scenario in (league, edited_league)
        )
    )
