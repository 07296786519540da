"""Team standings by driving style, based on the tags that players gave the maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lapledger.functions.text import is_non_empty
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.reports.outlook import team_points_by_map


def aggregate_points_by_style(map_points: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate by team and `style`: `maps` scored on, `points`, and the team's `share` of all points in that style.

    Maps with a missing or empty tag get the style ''.
    """
    styles = (
        tags.where(is_non_empty("tag"))
        .groupBy("map_id")
        .agg(F.min("tag").alias("style"))
    )
    with_style = skew_join(
        map_points.where("points > 0"), styles, "map_id", "left"
    ).fillna({"style": ""})
    totals = with_style.groupBy("team", "style").agg(
        count("*").alias("maps"), F.sum("points").alias("points")
    )
    return totals.selectExpr(
        "*", "points / sum(points) OVER (PARTITION BY style) AS share"
    )


def team_points_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each team's points by map style, to show what kind of driver it lacks."""
    league = League(spark, data_dir)
    return aggregate_points_by_style(
        team_points_by_map(league.scored_times, league.roster), league.table("map_tags")
    )
