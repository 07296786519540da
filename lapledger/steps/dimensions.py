"""Intermediate steps in building the roster and catalog dimensions."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.text import map_level
from lapledger.league import catalog
from lapledger.league.roster import parse_lookup_responses, clean_roster_rows
from lapledger.plans.league import FIRST_PAGE_SIZES, MAP_LIMIT, League
from lapledger.sources.responses import explode_entries
from lapledger.sources.tables import read_table


def listed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct username and team pairs in the team list, before account IDs are resolved."""
    return clean_roster_rows(read_table(spark, data_dir, "team_list")).distinct()


def looked_up_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account ID that the lookup service has ever returned for a username."""
    return parse_lookup_responses(read_table(spark, data_dir, "account_lookups"))


def fresh_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roster that a forced refresh would store."""
    return League(spark, data_dir).build_roster()


def training_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the club campaign that supplies the training maps."""
    campaign_df = catalog.find_club_campaign(
        read_table(spark, data_dir, "club_campaigns")
    )
    return campaign_df.select("list_pos", "campaign_id", "campaign.campaign_name")


def counting_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official and training campaigns, named as they appear in the standings."""
    return League(spark, data_dir).campaigns.drop("playlist")


def campaign_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every playlist entry of the official and training campaigns, including those without map details."""
    return catalog.explode_playlist(League(spark, data_dir).campaigns)


def landed_map_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maps in the landed detail responses, using the catalog's column names."""
    entries_df = explode_entries(
        read_table(spark, data_dir, "landed_responses"), "details"
    )
    return entries_df.select("response_id", "map_name", "map_id", "map_uid")


def fresh_official_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist entries joined to their map details, as a forced refresh would store them."""
    return League(spark, data_dir).build_official()


def favorite_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members' favorite maps with their catalog positions."""
    league = League(spark, data_dir)
    return catalog.build_favorites_catalog(
        league.table("favorite_list"), league.build_roster()
    )


def fresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog of official, training and favorite maps, as a forced refresh would store it."""
    return League(spark, data_dir).catalog


def first_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with all limits applied: the first page of each list, then the map limit."""
    return League(
        spark, data_dir, list_limits=FIRST_PAGE_SIZES, max_maps=MAP_LIMIT
    ).catalog


def catalog_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difficulty level parsed from the map name of each catalog row."""
    return League(spark, data_dir).catalog.select(
        "map_id", "map_name", map_level().alias("map_level")
    )
