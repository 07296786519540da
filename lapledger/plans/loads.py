"""Load raw records and landed responses. Invalid input is quarantined and never fails a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lapledger.league.catalog import explode_playlist
from lapledger.league.records import (
    TYPED_COLUMNS,
    VALID,
    validate_records,
    valid_records,
)
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.sources.responses import validate_responses, explode_entries
from lapledger.sources.tables import read_table
from lapledger.storage.folders import resolve_output_folder, overwrite_parquet

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_with_quarantine(
    validated_df: DataFrame, valid_verdict: str, folder: str
) -> DataFrame:
    """Write the rows to `folder/status=accepted` or `folder/status=quarantined` by their verdict, in one pass."""
    status = when(col("verdict") == valid_verdict, ACCEPTED).otherwise(QUARANTINED)
    return overwrite_parquet(
        validated_df.withColumn("status", status), folder, "status"
    )


def validate_record_responses(responses_df: DataFrame) -> DataFrame:
    """Return one typed row with a `verdict` per record entry, plus one row per unparseable response.

    Unparseable responses have a null `entry_pos`. Invalid rows keep their original JSON in `raw_text`.
    """
    validated_df = validate_records(
        explode_entries(responses_df, "records", keep_unreadable=True)
    )
    return validated_df.selectExpr(
        "response_id",
        "entry_pos",
        *TYPED_COLUMNS,
        "coalesce(fault, verdict) AS verdict",
        f"if(verdict = '{VALID}', NULL, raw_text) AS raw_text",
    )


def landed_records(responses_df: DataFrame) -> DataFrame:
    """Extract the valid records from landed responses."""
    return valid_records(explode_entries(responses_df, "records"))


def landed_playlists(responses_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return one row per playlist entry in the official and club pages; `map_id` is null if details are missing."""
    position_cols = ["response_id", "entry_pos AS campaign_pos"]
    official_df = explode_entries(responses_df, "official").selectExpr(
        *position_cols, "campaign_name AS campaign", "playlist"
    )
    club_df = explode_entries(responses_df, "club").selectExpr(
        *position_cols,
        "campaign_id",
        "campaign.playlist",
        "campaign.campaign_name AS campaign",
    )
    entries_df = explode_playlist(
        official_df.unionByName(club_df, allowMissingColumns=True)
    )
    return skew_join(
        entries_df, details_df.select("map_uid", "map_id").distinct(), "map_uid", "left"
    ).select(
        "response_id",
        "campaign_pos",
        "map_pos",
        "campaign_id",
        "campaign",
        "map_uid",
        "map_id",
    )


def record_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid fetched records as typed rows, quarantine the rest, and return the rejected rows with reasons."""
    validated_df = validate_records(
        read_table(spark, data_dir, "race_records")
    ).selectExpr(
        f"if(verdict = '{VALID}', NULL, driven_at) AS raw_driven_at",
        *TYPED_COLUMNS,
        "fetched_at",
        "verdict",
    )
    stored_df = write_with_quarantine(
        validated_df, VALID, resolve_output_folder(spark, out, "validated_records")
    )
    return stored_df.where(col("status") == QUARANTINED).selectExpr(
        "map_id",
        "account_id",
        "raw_driven_at AS driven_at",
        "record_time AS time_ms",
        "record_medal AS medal",
        "fetched_at",
        "verdict AS reason",
    )


def drive_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate all fetched batches into a table with one row per drive, overwriting any previous output."""
    return overwrite_parquet(
        League(spark, data_dir).drives,
        resolve_output_folder(spark, out, "drive_history"),
    )


def response_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate every landed response and quarantine those that must be refetched, including their bodies."""
    validated_df = validate_responses(read_table(spark, data_dir, "landed_responses"))
    validated_df = validated_df.withColumn(
        "body", expr("if(verdict = 'ok', NULL, body)")
    )
    stored_df = write_with_quarantine(
        validated_df, "ok", resolve_output_folder(spark, out, "judged_responses")
    )
    return stored_df.select("response_id", "endpoint", "verdict", "entries")


def load_record_responses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load landed record batches into one typed table, quarantining invalid entries and unparseable responses."""
    validated_df = validate_record_responses(
        read_table(spark, data_dir, "landed_responses")
    )
    stored_df = write_with_quarantine(
        validated_df, VALID, resolve_output_folder(spark, out, "landed_records")
    )
    return stored_df.where("entry_pos IS NOT NULL").drop("raw_text", "status")


def load_campaign_responses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load landed campaign pages into a playlist table, where a null `map_id` marks maps still missing details."""
    league = League(spark, data_dir)
    playlists_df = landed_playlists(
        league.table("landed_responses"), league.table("map_details")
    )
    return overwrite_parquet(
        playlists_df, resolve_output_folder(spark, out, "landed_playlists")
    )
