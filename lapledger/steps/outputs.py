"""Individual write steps of a refresh, each of which reads its output back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.league import schemas
from lapledger.league.season import CLOSING_RUN
from lapledger.plans.league import League
from lapledger.plans.refresh import Home, measure
from lapledger.storage.conform import conform
from lapledger.storage.csv_files import overwrite_csv
from lapledger.storage.folders import resolve_output_folder
from lapledger.storage.snapshots import format_run_stamp
from lapledger.storage.targets import publish


def stored_roster(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the roster that the next refresh would use, with a `rebuilt` flag that is true on a cache miss."""
    roster_df, rebuilt = League(
        spark, data_dir, store=resolve_output_folder(spark, out, "store")
    ).cached_roster
    return roster_df.withColumn("rebuilt", lit(rebuilt))


def exported_bests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the personal bests and read it back."""
    return overwrite_csv(
        League(spark, data_dir).bests,
        resolve_output_folder(spark, out, "personal_bests_csv"),
    )


def conformed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog conformed for a database load, with empty strings converted to null."""
    return conform(League(spark, data_dir).catalog)


def published_roster(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite only the published roster and read it back."""
    target = Home.at(spark, out).tables
    publish({"player_data": League(spark, data_dir).build_roster()}, target)
    return target.read("player_data")


def archived_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive only the scored records, under the timestamp of the season's closing run, and read them back."""
    archive = Home.at(spark, out).archive
    stamp = format_run_stamp(CLOSING_RUN)
    archive.write("map_records", stamp, League(spark, data_dir).scored())
    return archive.read("map_records", schemas.MAP_RECORDS_SCHEMA, [stamp])


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player, map and record counts that a refresh would report."""
    league = League(spark, data_dir)
    tables = {
        "player_data": league.roster,
        "map_catalog": league.catalog,
        "map_records": league.scored_times,
    }
    return reduce(
        DataFrame.unionByName, (measure(name, df) for name, df in tables.items())
    ).drop("points_sum")
