"""Streaming sessionization of drives. Arbitrarily late records can extend or merge sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    unix_micros,
)

from lapledger.functions.instants import MICROS_PER_SECOND
from lapledger.functions.integers import floor_div
from lapledger.league import schemas
from lapledger.league.records import DRIVE_KEY, valid_records
from lapledger.operators.joins import split_by_bloom_filter
from lapledger.storage.folders import checkpoint
from lapledger.storage.versioned import AppendLog, KeyedTable, explode_periods
from lapledger.streaming.live import BatchMergeTable, backfill

SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND


def _to_time_bucket(timestamp_col: str) -> Column:
    """Map a timestamp to a bucket one session gap wide. An account's drives in the same bucket share a session."""
    return floor_div(unix_micros(timestamp_col), SESSION_GAP_MICROS)


def sessionize_spans(spans: DataFrame) -> DataFrame:
    """Group each account's spans into sessions, keeping those whose session contains a `fresh` span.

    Adds the session bounds as `chain_start` and `chain_end`. An account has at most a couple of spans per time bucket.
    """
    account_window = Window.partitionBy("account_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("account_id", "chain")
    return (
        spans.withColumn(
            "after_break",
            unix_micros("started_at") - unix_micros(previous_max_end)
            > SESSION_GAP_MICROS,
        )
        .withColumn("chain", count_if("after_break").over(account_window))
        .withColumns(
            {
                "chain_start": F.min("started_at").over(session_window),
                "chain_end": F.max("ended_at").over(session_window),
                "changed": bool_or("fresh").over(session_window),
            }
        )
        .where("changed")
        .select(*spans.columns, "chain_start", "chain_end")
    )


class PlaySessions(BatchMergeTable):
    """Play sessions per account, split at gaps of over 30 minutes. Each batch recomputes only affected sessions."""

    name = "play_sessions"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = "account_id string, started_at timestamp, ended_at timestamp, drives bigint, maps bigint"
        keys = ["account_id", "started_at"]
        self.sessions = KeyedTable(
            spark, f"{self.folder}/sessions", schema, keys, bucket_by=["account_id"]
        )
        self.drives = AppendLog(
            spark,
            f"{self.folder}/drives",
            schemas.DRIVES_SCHEMA,
            ["account_id"],
            "driven_at",
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(valid_records(batch).select(DRIVE_KEY).distinct())
        self.drives.append(incoming, batch_id)
        new_spans = incoming.groupBy("account_id", _to_time_bucket("driven_at")).agg(
            F.min("driven_at").alias("started_at"), F.max("driven_at").alias("ended_at")
        )
        accounts = incoming.select("account_id").distinct()
        existing = self.sessions.read(before=batch_id, near=accounts).join(
            accounts, "account_id"
        )
        span_cols = ["account_id", "started_at", "ended_at"]
        spans = new_spans.selectExpr(*span_cols, "true AS fresh").unionByName(
            existing.selectExpr(*span_cols, "false AS fresh")
        )
        sessionized = checkpoint(sessionize_spans(spans))
        affected = sessionized.selectExpr(
            "account_id", "chain_start AS started_at", "chain_end AS ended_at"
        ).distinct()
        periods = affected.select(
            "account_id", explode_periods("started_at", "ended_at").alias("driven_at")
        )
        drives = self.drives.read(before=batch_id, near=periods).unionByName(incoming)
        tombstones = sessionized.where("NOT fresh").selectExpr(
            *span_cols, "true AS deleted"
        )
        recomputed = self._count(affected, drives).withColumn("deleted", lit(False))
        self.sessions.upsert(
            recomputed.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    @staticmethod
    def _count(sessions: DataFrame, drives: DataFrame) -> DataFrame:
        """Count distinct drives and maps per session. A drive received in several batches is duplicated in the log."""
        buckets = sessions.withColumn(
            "slot",
            explode(
                sequence(_to_time_bucket("started_at"), _to_time_bucket("ended_at"))
            ),
        )
        candidates, _ = split_by_bloom_filter(
            drives.withColumn("slot", _to_time_bucket("driven_at")),
            buckets,
            ["account_id", "slot"],
        )
        session_drives = candidates.join(buckets, ["account_id", "slot"]).distinct()
        return session_drives.groupBy(sessions.columns).agg(
            count("*").alias("drives"), count_distinct("map_id").alias("maps")
        )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group each player's incoming records into play sessions, merging sessions bridged by late records."""
    return backfill(PlaySessions(spark, out), data_dir).read()
