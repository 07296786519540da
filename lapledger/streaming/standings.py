"""Live team standings and team activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from lapledger.league import schemas
from lapledger.league.records import DRIVE_KEY, get_best_times, valid_records
from lapledger.league.roster import get_account_teams
from lapledger.league.scoring import score_members
from lapledger.league.standings import fill_standings, build_standings_grid
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import join_static, skew_join
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint, materialize
from lapledger.storage.versioned import KeyedTable
from lapledger.streaming.live import (
    LiveTable,
    BatchMergeTable,
    backfill,
    make_upsert_writer,
)


class LiveStandings(BatchMergeTable):
    """Campaign standings over all records so far, assuming a static roster and catalog.

    One record can change every score on its map, so all maps in a batch are rescored. Only rows with points are
    stored, since a player with no points on a map needs a new record to score there. The first batch after a
    start writes all campaigns, and later batches upsert only the affected ones.
    """

    name = "live_standings"
    SCORER = "map_id string, player_id string, record_time bigint, campaign string, username string, points bigint"

    def __init__(self, league: League, out: str | None = None):
        super().__init__(league.spark, out)
        self.league = league
        self.grid = build_standings_grid(league.catalog, league.roster)
        keys = ["campaign", "map_id"]
        self.scorers = KeyedTable(
            self.spark,
            f"{self.folder}/scorers",
            self.SCORER,
            keys,
            bucket_by=["campaign"],
        )
        self.standings = KeyedTable(
            self.spark,
            f"{self.folder}/standings",
            schemas.CAMPAIGN_STATS_SCHEMA,
            ["campaign"],
        )
        self._has_whole_grid = False

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        league = self.league
        incoming = valid_records(batch).select("map_id", "account_id", "record_time")
        catalog_matches = skew_join(
            league.catalog, incoming.select("map_id").distinct(), "map_id"
        )
        affected_keys = checkpoint(catalog_matches.select(self.scorers.keys).distinct())
        scorers = skew_join(
            self.scorers.read(before=batch_id, near=affected_keys),
            affected_keys,
            self.scorers.keys,
        )
        existing_times = checkpoint(
            scorers.selectExpr("map_id", "player_id AS account_id", "record_time")
        )
        codes = IdCodes.covering(
            league.catalog, league.roster, existing_times, batch, keep_book=False
        )
        best_times = checkpoint(
            get_best_times(codes.encode(existing_times.unionByName(incoming)))
        )
        scored = score_members(
            best_times, league.catalog, league.roster, league.rule, codes
        )
        self.scorers.upsert(scored.where("points > 0"), batch_id)
        if self.standings.has(batch_id):
            return
        if self._has_whole_grid:
            campaigns = affected_keys.select("campaign").distinct()
            scorers = skew_join(
                self.scorers.read(before=batch_id + 1, near=campaigns),
                campaigns,
                "campaign",
            )
            grid = self.grid.join(campaigns, "campaign")
            self.standings.upsert(
                fill_standings(grid, scorers, league.roster), batch_id
            )
        else:
            scorers = self.scorers.read(before=batch_id + 1)
            self.standings.replace(
                fill_standings(self.grid, scorers, league.roster), batch_id
            )
            self._has_whole_grid = True

    def read(self) -> DataFrame:
        if self.standings.has(0):
            return self.standings.read()
        return fill_standings(
            self.grid, self.scorers.read(before=0), self.league.roster
        )


class TeamActivity(LiveTable):
    """Drive counts per team over 7-day sliding windows that start at each UTC midnight."""

    name = "team_activity"

    def __init__(self, roster: DataFrame, out: str | None = None):
        super().__init__(roster.sparkSession, out)
        self.teams = materialize(get_account_teams(roster))
        schema = (
            "window_start timestamp, team string, drives bigint, last_drive timestamp"
        )
        self.weeks = KeyedTable(
            self.spark, f"{self.folder}/weeks", schema, ["window_start", "team"]
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        drives = join_static(
            valid_records(records).select(DRIVE_KEY).distinct(),
            self.teams,
            "account_id",
        )
        windowed_counts = drives.groupBy(
            window("driven_at", "7 days", "1 day"), "team"
        ).agg(count("*").alias("drives"), F.max("driven_at").alias("last_drive"))
        return make_upsert_writer(
            self.weeks, windowed_counts.withColumn("window_start", col("window.start"))
        )

    def read(self) -> DataFrame:
        return self.weeks.read()


def stream_campaign_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update team standings as records arrive, retracting points when a player is overtaken."""
    return backfill(LiveStandings(League(spark, data_dir), out), data_dir).read()


def stream_team_activity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count each team's drives over 7-day sliding windows as records arrive."""
    return backfill(
        TeamActivity(League(spark, data_dir).build_roster(), out), data_dir
    ).read()
