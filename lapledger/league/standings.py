"""Player and team point totals per campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapledger.functions.text import is_non_empty
from lapledger.league.roster import get_team_names
from lapledger.operators.joins import cross_join_labels, skew_join


def sum_player_points(scored: DataFrame) -> DataFrame:
    """Sum points per campaign and username, keeping zero totals and excluding unnamed campaigns."""
    return (
        scored.where(is_non_empty("campaign"))
        .groupBy("campaign", "username")
        .agg(F.sum("points").alias("points"))
    )


def player_totals(scored: DataFrame) -> DataFrame:
    """Return only the positive player totals, which requires aggregating just a few rows per map."""
    return sum_player_points(scored.where("points > 0"))


def join_totals_to_teams(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Join player totals to teams on username. A username on two teams contributes its full total to both."""
    return skew_join(
        totals, roster.select("username", "team").dropna(subset="team"), "username"
    )


def aggregate_team_totals(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute total points and the MVP per campaign for each team that scored. MVP ties go to the lowest username."""
    return (
        join_totals_to_teams(totals, roster)
        .groupBy("campaign", "team")
        .agg(
            F.sum("points").alias("points"),
            expr("min(struct(-points, username)).username AS mvp"),
            F.max("points").alias("mvp_points"),
        )
    )


def build_standings_grid(catalog: DataFrame, roster: DataFrame) -> DataFrame:
    """Cross join all campaigns with all teams. Unnamed campaigns are grouped under the empty string."""
    return cross_join_labels(
        catalog.select("campaign").fillna("").distinct(), get_team_names(roster)
    )


def fill_standings(grid: DataFrame, scored: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join team totals onto the grid, filling in 0 points and an empty MVP for teams that did not score."""
    standings = grid.join(
        aggregate_team_totals(player_totals(scored), roster),
        ["campaign", "team"],
        "left",
    )
    return standings.fillna({"points": 0, "mvp": "", "mvp_points": 0})


def compute_campaign_standings(
    scored: DataFrame, catalog: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute the standings of every team in every campaign.

    Missing rows are filled at team level, after aggregation, because a cross join of players and campaigns would
    grow quadratically.
    """
    return fill_standings(build_standings_grid(catalog, roster), scored, roster)
