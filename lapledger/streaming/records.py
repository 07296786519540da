"""Live tables of drives and personal bests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from lapledger.league import schemas
from lapledger.league.records import (
    PERSONAL_BEST_KEY,
    DRIVE_KEY,
    VALID,
    get_best_records,
    valid_records,
)
from lapledger.plans.loads import ACCEPTED, QUARANTINED, validate_record_responses
from lapledger.storage.versioned import KeyedTable
from lapledger.streaming.live import LiveTable, backfill, make_upsert_writer


class IngestedDrives(LiveTable):
    """Deduplicated valid drives from the landed responses. Invalid data is quarantined."""

    name = "ingested_drives"
    inputs = ("landed_responses",)
    DRIVE = (*DRIVE_KEY, "record_medal")
    SCHEMA = (
        "response_id bigint, entry_pos bigint, map_id string, account_id string, driven_at timestamp, "
        "record_time bigint, record_medal bigint, verdict string, raw_text string, status string"
    )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        is_rejected = col("verdict") != VALID
        # Deduplicate valid drives across responses, but report invalid entries once per source position.
        source_cols = {
            name: when(is_rejected, col(name)) for name in ("response_id", "entry_pos")
        }
        entries = (
            validate_record_responses(responses)
            .withColumns(source_cols)
            .dropDuplicates([*self.DRIVE, *source_cols])
        )
        classified = entries.withColumn(
            "status", when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
        )
        return (
            classified.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/entries")
        )

    def read(self) -> DataFrame:
        return self._entries(ACCEPTED).select(*self.DRIVE)

    def quarantine(self) -> DataFrame:
        """Return invalid entries and unparseable responses, with their verdicts and raw text."""
        return self._entries(QUARANTINED).drop("status")

    def _entries(self, status: str) -> DataFrame:
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet(f"{self.folder}/entries")
            .where(col("status") == status)
        )


class LiveBests(LiveTable):
    """The personal best and latest fetch time for each account and map."""

    name = "live_bests"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = f"{schemas.PERSONAL_BESTS_SCHEMA}, last_fetched timestamp"
        self.bests = KeyedTable(
            spark, f"{self.folder}/bests", schema, PERSONAL_BEST_KEY
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return make_upsert_writer(
            self.bests,
            get_best_records(valid_records(records), last_fetched=F.max("fetched_at")),
        )

    def read(self) -> DataFrame:
        return self.bests.read()


def stream_record_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest record responses as they land: parse, validate, deduplicate and append each drive exactly once."""
    return backfill(IngestedDrives(spark, out), data_dir).read()


def stream_personal_bests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the personal bests table as records arrive."""
    return backfill(LiveBests(spark, out), data_dir).read()
