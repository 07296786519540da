"""Join transfers to their first-week records, regardless of which stream arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc, expr, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from lapledger.functions.instants import MICROS_PER_DAY
from lapledger.functions.integers import floor_div
from lapledger.league import schemas
from lapledger.league.membership import filter_valid_edits
from lapledger.league.records import DRIVE_KEY, valid_records
from lapledger.league.roster import resolve_account_ids
from lapledger.operators.joins import split_by_bloom_filter, skew_join
from lapledger.operators.ordering import Running, with_preceding_aggregates
from lapledger.sources.tables import read_table
from lapledger.storage.folders import checkpoint, materialize
from lapledger.storage.versioned import AppendLog, KeyedTable, explode_periods
from lapledger.streaming.live import BatchMergeTable, backfill

FIRST_WEEK_END_EXPR = f"timestamp_micros(unix_micros(edited_at) + {7 * MICROS_PER_DAY})"


def prefilter_first_week_drives(transfers: DataFrame, drives: DataFrame) -> DataFrame:
    """Return the transferred accounts' distinct first-week drives, plus a few false positives.

    Drives are filtered before any shuffle and repartitioned evenly before the join. Otherwise the many small log
    files and the few large batch partitions would be assigned to tasks by count rather than size, causing skew.
    """

    def with_week(df: DataFrame, timestamp_expr: str) -> DataFrame:
        return df.withColumn(
            "week", floor_div(unix_micros(expr(timestamp_expr)), 7 * MICROS_PER_DAY)
        )

    transfer_weeks = with_week(transfers, "edited_at").union(
        with_week(transfers, FIRST_WEEK_END_EXPR)
    )
    candidates, _ = split_by_bloom_filter(
        with_week(drives, "driven_at"), transfer_weeks, ["account_id", "week"]
    )
    return skew_join(
        candidates.drop("week").distinct(),
        transfers.select("account_id").distinct(),
        "account_id",
    )


def with_first_week_stats(transfers: DataFrame, drives: DataFrame) -> DataFrame:
    """Add the account's `drives` count and `first_drive` time for the week starting at each transfer's `edited_at`.

    To avoid a range join, marker rows for the start and end of the week are unioned with the account's drives. One
    reverse-chronological scan then gives each marker the count and earliest time of the drives at or after it.
    """
    boundaries_expr = (
        f"stack(2, edited_at, 1, {FIRST_WEEK_END_EXPR}, -1) AS (instant, sign)"
    )
    markers = transfers.selectExpr("edit_id", "account_id", boundaries_expr)
    timeline = markers.unionByName(
        drives.selectExpr("account_id", "driven_at AS instant", "driven_at"),
        allowMissingColumns=True,
    )
    running_stats = with_preceding_aggregates(
        timeline,
        ["account_id"],
        [desc("instant"), asc_nulls_first("edit_id")],
        from_here=Running.sum("int(driven_at IS NOT NULL)"),
        nearest=Running.min("driven_at"),
    )
    first_week_stats = (
        running_stats.where("edit_id IS NOT NULL")
        .groupBy("edit_id")
        .agg(expr("sum(sign * from_here) AS drives"), expr("min(nearest) AS nearest"))
        .selectExpr("edit_id", "drives", "if(drives > 0, nearest, NULL) AS first_drive")
    )
    return transfers.join(first_week_stats, "edit_id")


class TransferDebuts(BatchMergeTable):
    """First-week drive stats per transfer. Each batch recomputes new transfers and those affected by its drives."""

    name = "transfer_debuts"
    inputs = ("team_edits", "race_records")
    TRANSFER = "edit_id bigint, username string, team string, account_id string, edited_at timestamp"
    DEBUT = "edit_id bigint, username string, team string, player_id string, drives bigint, first_drive timestamp"

    def __init__(self, lookups: DataFrame, out: str | None = None):
        super().__init__(lookups.sparkSession, out)
        self.ids = materialize(
            resolve_account_ids(lookups).withColumnRenamed("player_id", "account_id")
        )
        self.transfers = AppendLog(
            self.spark, f"{self.folder}/transfers", self.TRANSFER, ["account_id"]
        )
        self.drives = AppendLog(
            self.spark,
            f"{self.folder}/drives",
            schemas.DRIVES_SCHEMA,
            ["account_id"],
            "driven_at",
        )
        self.debuts = KeyedTable(
            self.spark, f"{self.folder}/debuts", self.DEBUT, ["edit_id"]
        )

    def writer(self, edits: DataFrame, records: DataFrame) -> DataStreamWriter:
        return super().writer(edits.unionByName(records, allowMissingColumns=True))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        transfer_edits = filter_valid_edits(batch.drop("account_id")).dropna(
            subset="team"
        )
        new_transfers = checkpoint(
            skew_join(transfer_edits, self.ids, "username").select(
                self.transfers.fields.names
            )
        )
        new_drives = checkpoint(valid_records(batch).select(DRIVE_KEY).distinct())
        self.transfers.append(new_transfers, batch_id)
        self.drives.append(new_drives, batch_id)
        drive_ranges = new_drives.groupBy("account_id").agg(
            F.min("driven_at").alias("earliest"), F.max("driven_at").alias("latest")
        )
        affected = skew_join(
            self.transfers.read(before=batch_id, near=new_drives),
            drive_ranges,
            "account_id",
        ).where(f"edited_at <= latest AND earliest < {FIRST_WEEK_END_EXPR}")
        to_recompute = checkpoint(
            new_transfers.unionByName(affected.select(new_transfers.columns)).distinct()
        )
        periods = to_recompute.select(
            "account_id",
            explode_periods("edited_at", FIRST_WEEK_END_EXPR).alias("driven_at"),
        )
        candidate_drives = self.drives.read(before=batch_id, near=periods).unionByName(
            new_drives
        )
        drives = prefilter_first_week_drives(to_recompute, candidate_drives)
        self.debuts.upsert(
            with_first_week_stats(to_recompute, drives).withColumnRenamed(
                "account_id", "player_id"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.debuts.read()


def stream_transfer_debuts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join the transfer and record streams to find players who race in their first week with a team."""
    return backfill(
        TransferDebuts(read_table(spark, data_dir, "account_lookups"), out), data_dir
    ).read()
