"""Incremental updates of stored tables.

Each merge is atomic and writes only the affected keys. Merges are idempotent, so they are safe to rerun after a
failure or with the same input. Each query initializes its table if it does not yet exist in `out`.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from lapledger.league import schemas
from lapledger.league.membership import filter_valid_edits
from lapledger.league.records import (
    PERSONAL_BEST_KEY,
    get_best_records,
    record_sort_key,
)
from lapledger.league.roster import clean_roster_rows
from lapledger.league.scoring import LEAGUE_POINTS_RULE, PointsRule, score_league
from lapledger.league.season import LAST_MONTH_START
from lapledger.league.standings import player_totals
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import split_by_bloom_filter, skew_join
from lapledger.plans.league import League
from lapledger.plans.loads import landed_records
from lapledger.sources.responses import explode_entries
from lapledger.storage.folders import materialize, resolve_output_folder
from lapledger.storage.versioned import KeyedTable

# Schema and key columns of each stored table.
STORED_TABLES = {
    "personal_bests": (schemas.PERSONAL_BESTS_SCHEMA, PERSONAL_BEST_KEY),
    "map_details": ("map_uid string, map_id string, map_name string", ["map_uid"]),
    "map_records": (schemas.MAP_RECORDS_SCHEMA, ["map_id"]),
    "player_totals": (
        "campaign string, username string, points bigint",
        ["campaign", "username"],
    ),
    "team_list": (
        "username string, team string, edit_id bigint, edited_at timestamp, removed boolean",
        ["username"],
    ),
}


def open_stored_table(
    spark: SparkSession,
    out: str | None,
    name: str,
    build_initial: Callable[[], DataFrame],
) -> KeyedTable:
    """Open one of `STORED_TABLES` at `out/NAME`, initializing it with `build_initial` if it does not exist."""
    table = KeyedTable(
        spark, resolve_output_folder(spark, out, name), *STORED_TABLES[name]
    )
    if table.next_version() == 0:
        table.replace(build_initial())
    return table


def _upsert_changes(table: KeyedTable, changed_df: DataFrame) -> DataFrame:
    """Upsert the changed rows and return their keys and `outcome`. A null `held` (stored value) marks an insert."""
    outcome_expr = "if(held IS NULL, 'inserted', 'updated') AS outcome"
    upserts_df = materialize(changed_df.selectExpr(*table.fields.names, outcome_expr))
    table.upsert(upserts_df)
    return upserts_df.select(*table.keys, "outcome")


def _with_outcomes(table: KeyedTable, outcomes_df: DataFrame) -> DataFrame:
    candidates_df, unmatched_df = split_by_bloom_filter(
        table.read(), outcomes_df, table.keys
    )
    labelled_df = candidates_df.join(outcomes_df, table.keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return labelled_df.fillna({"outcome": "unchanged"})


def merge_bests(table: KeyedTable, records_df: DataFrame) -> DataFrame:
    """Upsert the records that are new or better than the stored best, and return their keys and outcomes."""
    incoming_df = materialize(get_best_records(records_df))
    candidates_df, _ = split_by_bloom_filter(
        table.read(), incoming_df, PERSONAL_BEST_KEY
    )
    existing_df = candidates_df.select(
        *PERSONAL_BEST_KEY, record_sort_key().alias("held")
    )
    improved_df = incoming_df.join(existing_df, PERSONAL_BEST_KEY, "left").where(
        isnull("held") | (record_sort_key() < col("held"))
    )
    return _upsert_changes(table, improved_df)


def merge_details(table: KeyedTable, responses_df: DataFrame) -> DataFrame:
    """Upsert the latest landed details for each `map_uid`, and return the changed UIDs and their outcomes."""
    entries_df = explode_entries(responses_df, "details").unionByName(
        explode_entries(responses_df, "favorites").drop("author")
    )
    latest_df = (
        entries_df.dropna(subset=["map_uid", "map_id"])
        .groupBy("map_uid")
        .agg(
            expr(
                "max_by(struct(map_id, map_name), struct(fetched_at, response_id, entry_pos)) AS latest"
            )
        )
    )
    existing_df = table.read().selectExpr("map_uid", "struct(map_id, map_name) AS held")
    merged_df = latest_df.join(existing_df, "map_uid", "left").selectExpr(
        "map_uid",
        "latest.map_id",
        "coalesce(latest.map_name, held.map_name) AS map_name",
        "held",
    )
    return _upsert_changes(
        table, merged_df.where("NOT held <=> struct(map_id, map_name)")
    )


def rescore_maps(
    table: KeyedTable,
    records_df: DataFrame,
    catalog_df: DataFrame,
    roster_df: DataFrame,
    rule: PointsRule = LEAGUE_POINTS_RULE,
) -> DataFrame:
    """Rescore and upsert the maps that have new records, and return the players whose time or points changed.

    The stored rows already contain every member's best, so the full record history is not read.
    """
    incoming_df = materialize(get_best_records(records_df))
    old_scores_df = materialize(
        skew_join(
            table.read(), incoming_df.select("map_id").distinct(), "map_id", "left_semi"
        )
    )
    existing_df = old_scores_df.withColumnsRenamed(
        {"player_id": "account_id", "timestamp": "driven_at"}
    ).select(incoming_df.columns)
    combined_df = existing_df.unionByName(incoming_df)
    codes = IdCodes.covering(combined_df, catalog_df, roster_df)
    new_scores_df = materialize(
        score_league(
            get_best_records(codes.encode(combined_df)),
            catalog_df,
            roster_df,
            rule,
            codes,
        )
    )
    table.upsert(new_scores_df)

    def aggregate_by_map_and_player(scored_df: DataFrame, prefix: str) -> DataFrame:
        grouped = codes.encode(scored_df).groupBy("map_id", "player_id")
        return grouped.agg(
            F.min("record_time").alias(f"{prefix}_time"),
            F.sum("points").alias(f"{prefix}_points"),
        )

    changed_df = (
        aggregate_by_map_and_player(new_scores_df, "new")
        .join(
            aggregate_by_map_and_player(old_scores_df, "old"),
            ["map_id", "player_id"],
            "left",
        )
        .where("NOT (old_time <=> new_time AND old_points <=> new_points)")
        .select(
            "map_id", "player_id", "old_time", "new_time", "old_points", "new_points"
        )
    )
    return codes.decode(changed_df, "map_id", "player_id")


def diff_player_totals(published_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the published player totals into the new totals."""
    old_df = published_df.withColumnRenamed("points", "old_points")
    new_df = totals_df.withColumnRenamed("points", "new_points")
    action_expr = "CASE WHEN old_points IS NULL THEN 'insert' WHEN new_points IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_df.join(new_df, ["campaign", "username"], "full")
        .where("NOT old_points <=> new_points")
        .selectExpr(
            "campaign",
            "username",
            f"{action_expr} AS action",
            "old_points",
            "new_points",
        )
    )


def apply_totals_changes(table: KeyedTable, changes_df: DataFrame) -> None:
    """Merge the result of `diff_player_totals` into the published totals."""
    table.upsert(
        changes_df.selectExpr(
            "campaign",
            "username",
            "new_points AS points",
            "action = 'delete' AS deleted",
        )
    )


def apply_team_edits(table: KeyedTable, edits_df: DataFrame) -> None:
    """Upsert the latest valid edit for each username (last write wins).

    A removed username is kept as a tombstone (`removed`) with its edit ID and timestamp, so that a late-arriving
    older edit cannot restore it.
    """
    latest_edit = expr(
        "max(struct(edited_at, edit_id, team, edit_kind = 'remove' AS removed)) AS last"
    )
    latest_df = (
        filter_valid_edits(edits_df)
        .groupBy("username")
        .agg(latest_edit)
        .select("username", "last.*")
    )
    existing_df = (
        table.read()
        .where("edit_id IS NOT NULL")
        .selectExpr("username", "struct(edited_at, edit_id) AS held")
    )
    table.upsert(
        latest_df.join(existing_df, "username", "left").where(
            "held IS NULL OR held < struct(edited_at, edit_id)"
        )
    )


def merge_landed_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the landed records into the stored personal bests, and return the table with each row's outcome."""
    league = League(spark, data_dir)
    table = open_stored_table(spark, out, "personal_bests", lambda: league.bests)
    return _with_outcomes(
        table, merge_bests(table, landed_records(league.table("landed_responses")))
    )


def merge_map_details(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert new and renamed maps into the stored map details, and return the table with each row's outcome."""
    league = League(spark, data_dir)
    table = open_stored_table(
        spark, out, "map_details", lambda: league.table("map_details").distinct()
    )
    return _with_outcomes(table, merge_details(table, league.table("landed_responses")))


def incremental_rescore(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the stored scores with the landed records, and return the players whose time or points changed."""
    league = League(spark, data_dir)
    table = open_stored_table(spark, out, "map_records", league.scored)
    return rescore_maps(
        table,
        landed_records(league.table("landed_responses")),
        league.catalog,
        league.roster,
    )


def publish_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    previous_run: datetime = LAST_MONTH_START,
) -> DataFrame:
    """Publish the player totals by applying only the changes since the previous run, and return those changes."""
    league = League(spark, data_dir)
    table = open_stored_table(
        spark, out, "player_totals", lambda: player_totals(league.scored(previous_run))
    )
    changes_df = materialize(
        diff_player_totals(table.read(), player_totals(league.scored_times))
    )
    apply_totals_changes(table, changes_df)
    return changes_df


def merge_team_edits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the transfers, additions and removals to the stored team list, and return the updated list."""
    league = League(spark, data_dir)

    def build_initial_team_list() -> DataFrame:
        team_list_df = clean_roster_rows(league.table("team_list")).distinct()
        return team_list_df.selectExpr(
            "*",
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS removed",
        )

    table = open_stored_table(spark, out, "team_list", build_initial_team_list)
    apply_team_edits(table, league.table("team_edits"))
    return table.read().where("NOT removed").select("username", "team", "edit_id")
