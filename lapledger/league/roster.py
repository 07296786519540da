"""League roster: players, their account ids and their teams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from lapledger.functions.json_text import parse_json
from lapledger.functions.text import empty_to_null, is_non_empty


def parse_lookup_responses(lookups: DataFrame) -> DataFrame:
    """Parse name service responses into one row per username and id, skipping bodies that are not JSON objects."""
    entries = explode(parse_json(col("body"), "map<string, string>")).alias(
        "username", "player_id"
    )
    return lookups.select("lookup_id", entries).where("player_id IS NOT NULL")


def resolve_account_ids(lookups: DataFrame) -> DataFrame:
    """Resolve each username to an account id, using the latest lookup that returned one."""
    latest_player_id = expr("max(struct(lookup_id, player_id)).player_id AS player_id")
    return parse_lookup_responses(lookups).groupBy("username").agg(latest_player_id)


def clean_roster_rows(df: DataFrame) -> DataFrame:
    """Drop team list or edit rows that have no username, and convert empty team names to null."""
    return df.where(is_non_empty("username")).withColumn("team", empty_to_null("team"))


def build_roster(team_list: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per username and team, with the account id. Usernames without an id are dropped."""
    members = clean_roster_rows(team_list).select("username", "team").distinct()
    return members.join(resolve_account_ids(lookups), "username").select(
        "username", "player_id", "team"
    )


def get_team_names(roster: DataFrame) -> DataFrame:
    """Return the non-null `team` values of the roster, including duplicates."""
    return roster.select("team").dropna()


def get_member_accounts(roster: DataFrame) -> DataFrame:
    """Return the distinct `account_id` values of the roster."""
    return roster.selectExpr("player_id AS account_id").distinct()


def get_account_teams(roster: DataFrame) -> DataFrame:
    """Return the distinct non-null (`account_id`, `team`) pairs."""
    return roster.selectExpr("player_id AS account_id", "team").dropna().distinct()
