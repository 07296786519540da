"""Team membership history, derived from the team list and its edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from lapledger.league.roster import clean_roster_rows
from lapledger.operators.ordering import Running, with_preceding_aggregates


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the 'set' and 'remove' edits that have a username. `team` is the team after the edit, or null if none."""
    valid_edits = clean_roster_rows(edits).where("edit_kind IN ('set', 'remove')")
    return valid_edits.withColumn("team", expr("if(edit_kind = 'set', team, NULL)"))


def build_team_timeline(team_list: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each username's `teams` as of each edit timestamp (`instant`), which is null for the initial team list.

    If a username has several edits at the same timestamp, the highest `edit_id` takes precedence.
    """
    initial_teams = (
        clean_roster_rows(team_list)
        .groupBy("username")
        .agg(collect_set("team").alias("teams"))
    )
    team_updates = (
        filter_valid_edits(edits)
        .groupBy("username", col("edited_at").alias("instant"))
        .agg(expr("array_compact(array(max_by(team, edit_id))) AS teams"))
    )
    return team_updates.unionByName(initial_teams, allowMissingColumns=True)


def build_membership_intervals(timeline: DataFrame) -> DataFrame:
    """Return one row per continuous team membership, as [`valid_from`, `valid_to`). A null bound is unbounded."""
    with_previous = with_preceding_aggregates(
        timeline,
        ["username"],
        ["instant"],
        previous=Running.max("struct(instant, teams)"),
    )
    added_teams = "array_except(teams, coalesce(previous.teams, array()))"
    removed_teams = "array_except(previous.teams, teams)"
    changes = with_previous.selectExpr(
        "username",
        "instant",
        f"stack(2, {added_teams}, 1, {removed_teams}, 0) AS (moved, joins)",
    ).selectExpr("username", "explode(moved) AS team", "instant", "joins")
    return (
        with_preceding_aggregates(
            changes,
            ["username", "team"],
            ["instant"],
            earlier_spells=Running.sum("joins"),
        )
        .groupBy("username", "team", expr("earlier_spells + joins AS spell_no"))
        .agg(
            expr("max(instant) FILTER (WHERE joins = 1) AS valid_from"),
            expr("max(instant) FILTER (WHERE joins = 0) AS valid_to"),
        )
    )
