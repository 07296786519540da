"""Intermediate steps in computing points from raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.functions.integers import to_whole_seconds
from lapledger.league.records import PERSONAL_BEST_KEY, TYPED_COLUMNS, validate_records
from lapledger.league.scoring import (
    join_bests_to_roster,
    compute_podiums,
    aggregate_by_second,
)
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.plans.league import League
from lapledger.plans.loads import landed_records
from lapledger.reports.maps import LEADERBOARD_ORDER
from lapledger.sources.tables import read_table


def record_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's raw and parsed timestamp. The parsed value is null for malformed input."""
    return validate_records(read_table(spark, data_dir, "race_records")).select(
        *PERSONAL_BEST_KEY, "driven_at", "instant"
    )


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's time, extracted from the score struct, and its validation result."""
    validated_df = validate_records(read_table(spark, data_dir, "race_records"))
    return validated_df.selectExpr(*TYPED_COLUMNS, "verdict").select(
        *PERSONAL_BEST_KEY, "record_time", "verdict"
    )


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched records, dropping those with missing or invalid values."""
    return League(spark, data_dir).records


def all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records from the fetched and newly landed batches."""
    league = League(spark, data_dir)
    return league.records.unionByName(landed_records(league.table("landed_responses")))


def best_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each personal best with the whole-second time used to rank it."""
    return League(spark, data_dir).times.withColumn("second", to_whole_seconds())


def counting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal bests eligible for scoring: those set by members on catalog maps."""
    return League(spark, data_dir).counting_times


def times_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all personal bests, including non-members', to the catalog, with one row per matching catalog row."""
    league = League(spark, data_dir)
    return skew_join(
        league.times, league.catalog.select("map_id", "map_name", "campaign"), "map_id"
    )


def times_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all personal bests, including those on non-catalog maps, to the roster, with one row per roster match."""
    league = League(spark, data_dir)
    return join_bests_to_roster(league.times, league.roster)


def ordered_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible personal bests with a global row number, ordered by map, exact time and account."""
    return with_global_row_number(
        League(spark, data_dir).counting_times, LEADERBOARD_ORDER, "line_no"
    )


def second_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tied rows and their shared rank for each scored map and whole-second time."""
    per_second_df = aggregate_by_second(League(spark, data_dir).scored_times)
    return per_second_df.selectExpr(
        "map_id", "second", "tied", "ahead + 1 AS second_rank"
    )


def small_field_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per map, the points deducted from each entry when there are too few entries to fill the podium."""
    league = League(spark, data_dir)
    podiums_df = compute_podiums(league.scored_times, league.rule.podium)
    return podiums_df.select(
        "map_id", (league.rule.podium - col("field")).alias("penalty")
    )


def scored_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for each entry, in the narrow projection used to aggregate the standings."""
    return League(spark, data_dir).scored_times.select(
        "map_id", "campaign", "username", "record_time", "points"
    )
