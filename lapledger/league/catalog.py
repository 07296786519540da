"""Catalog of maps eligible for scoring: official campaigns, the training campaign and member-authored favorites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapledger.functions.text import is_non_empty
from lapledger.operators.joins import skew_join

# Id of the club campaign that contains the training maps, and display names of the two extra campaigns.
TRAINING_CAMPAIGN_ID = 3918
TRAINING = "Training"
FAVORITES = "Favorites"

OFFICIAL_RANK = 0
TRAINING_RANK = 1
FAVORITES_RANK = 2
CATALOG_ORDER = ["source_rank", "campaign_pos", "map_pos"]
MAP_COLUMNS = ["campaign", "map_name", "map_id", "map_uid"]


def find_club_campaign(
    club_campaigns: DataFrame, campaign_id: int = TRAINING_CAMPAIGN_ID
) -> DataFrame:
    """Return the first club campaign with the given id, or an empty DataFrame if there is no match."""
    return (
        club_campaigns.where(col("campaign_id") == campaign_id)
        .orderBy("list_pos")
        .limit(1)
    )


def build_league_campaigns(
    official_campaigns: DataFrame, training_campaign: DataFrame | None = None
) -> DataFrame:
    """Union the official campaigns with the optional training campaign, each with its sort keys and playlist."""
    campaigns = official_campaigns.selectExpr(
        "campaign_name AS campaign",
        f"bigint({OFFICIAL_RANK}) AS source_rank",
        "list_pos AS campaign_pos",
        "playlist",
    )
    if training_campaign is None:
        return campaigns
    return campaigns.unionByName(
        training_campaign.selectExpr(
            "campaign.playlist",
            f"'{TRAINING}' AS campaign",
            f"bigint({TRAINING_RANK}) AS source_rank",
            "list_pos AS campaign_pos",
        )
    )


def explode_playlist(campaigns: DataFrame) -> DataFrame:
    """Explode `playlist` into one row per entry, with its `map_uid` and zero-based `map_pos`."""
    entries = campaigns.selectExpr(
        "*", "posexplode(playlist.map_uid) AS (map_pos, map_uid)"
    )
    return entries.drop("playlist").withColumn("map_pos", expr("bigint(map_pos)"))


def build_campaign_catalog(campaigns: DataFrame, map_details: DataFrame) -> DataFrame:
    """Build catalog rows by joining playlist entries to map details, dropping unmatched entries."""
    return skew_join(
        explode_playlist(campaigns), map_details.distinct(), "map_uid"
    ).select(*MAP_COLUMNS, *CATALOG_ORDER)


def build_favorites_catalog(favorites: DataFrame, roster: DataFrame) -> DataFrame:
    """Build catalog rows by joining favorites to the roster on author, one row per matching roster row."""
    return skew_join(
        favorites, roster.selectExpr("player_id AS author"), "author"
    ).selectExpr(
        f"'{FAVORITES}' AS campaign",
        "map_name",
        "map_id",
        "map_uid",
        f"bigint({FAVORITES_RANK}) AS source_rank",
        "bigint(0) AS campaign_pos",
        "list_pos AS map_pos",
    )


def limit_catalog(catalog: DataFrame, max_maps: int | None) -> DataFrame:
    """Limit the catalog to `max_maps` rows, if set. Favorites are dropped first, then training maps."""
    return (
        catalog if max_maps is None else catalog.orderBy(CATALOG_ORDER).limit(max_maps)
    )


def get_distinct_campaign_maps(catalog: DataFrame) -> DataFrame:
    """Return the distinct (`campaign`, `map_id`) pairs, excluding unnamed campaigns."""
    return (
        catalog.where(is_non_empty("campaign")).select("campaign", "map_id").distinct()
    )
