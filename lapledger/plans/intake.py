"""End-to-end ingestion job: quarantine invalid input, merge pending data, and refresh the published tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapledger.league.records import VALID
from lapledger.league.season import CLOSING_RUN, INTAKE_RUN
from lapledger.plans.league import League
from lapledger.plans.loads import validate_record_responses
from lapledger.plans.merges import (
    merge_bests,
    merge_details,
    merge_team_edits,
    open_stored_table,
)
from lapledger.plans.refresh import Home, RefreshReport, refresh, require_success
from lapledger.session import run_concurrently
from lapledger.sources.responses import validate_responses
from lapledger.storage.folders import materialize
from lapledger.storage.versioned import KeyedTable

REJECTED_SCHEMA = (
    "response_id bigint, entry_pos bigint, verdict string, raw_text string"
)


def open_rejected_table(home: Home) -> KeyedTable:
    """Open the quarantine table of failed responses (null `entry_pos`) and invalid record entries from all runs."""
    return KeyedTable(
        home.spark, f"{home.quarantine.folder}/landed", REJECTED_SCHEMA, ["response_id"]
    )


def ingest_and_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str,
    run_time: datetime | None = None,
    **options,
) -> RefreshReport:
    """Merge the landed responses and team edits into the stored tables under `out`, then refresh from those tables.

    The stored tables are initialized from the inputs on the first run. Every merge keeps the best or latest row, so
    duplicates and arrival order do not affect the result, and an interrupted run is safe to retry. The roster and
    official maps are rebuilt. `options` are passed to `refresh`.
    """
    home = Home(spark, out)
    league = League(spark, data_dir)
    responses_df = league.table("landed_responses")
    entries_df = materialize(
        validate_record_responses(responses_df).where("entry_pos IS NOT NULL")
    )

    def quarantine_rejected() -> None:
        failed_df = (
            validate_responses(responses_df)
            .where("verdict <> 'ok'")
            .withColumnRenamed("body", "raw_text")
        )
        invalid_df = entries_df.where(entries_df.verdict != VALID)
        open_rejected_table(home).upsert(
            invalid_df.unionByName(failed_df, allowMissingColumns=True)
        )

    def update_bests() -> DataFrame:
        table = open_stored_table(
            spark, home.store, "personal_bests", lambda: league.bests
        )
        merge_bests(table, entries_df.where(entries_df.verdict == VALID))
        return table.read()

    def update_details() -> DataFrame:
        table = open_stored_table(
            spark,
            home.store,
            "map_details",
            lambda: league.table("map_details").distinct(),
        )
        merge_details(table, responses_df)
        return table.read()

    def update_team_list() -> DataFrame:
        return merge_team_edits(spark, data_dir, home.store).drop("edit_id")

    _, bests_df, *merged_dfs = run_concurrently(
        spark,
        lambda step: step(),
        [quarantine_rejected, update_bests, update_details, update_team_list],
    )
    inputs = dict(zip(("map_details", "team_list"), merged_dfs, strict=True))
    return refresh(
        spark,
        data_dir,
        out,
        run_time,
        force=True,
        inputs=inputs,
        stored_bests=bests_df,
        **options,
    )


def refresh_from_landed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_time: datetime = INTAKE_RUN,
) -> DataFrame:
    """Ingest all landed responses and team edits, republish the four tables, and return the old and new standings."""
    home = Home.at(spark, out)
    if not home.archive.stamps("map_records"):
        require_success(refresh(spark, data_dir, home.folder, CLOSING_RUN))

    def read_standings(prefix: str) -> DataFrame:
        published_df = home.tables.read("campaign_stats").fillna("")
        return published_df.selectExpr(
            "campaign", "team", f"points AS {prefix}_points", f"mvp AS {prefix}_mvp"
        )

    old_standings_df = materialize(read_standings("old"))
    require_success(ingest_and_refresh(spark, data_dir, home.folder, run_time))
    comparison_df = old_standings_df.join(
        read_standings("new"), ["campaign", "team"], "full"
    )
    return comparison_df.select(
        "campaign", "team", "old_points", "new_points", "old_mvp", "new_mvp"
    )
