"""Data quality audits for input issues that would otherwise silently affect the standings."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    translate,
    trim,
    unix_micros,
)

from lapledger.functions.instants import MICROS_PER_SECOND
from lapledger.functions.integers import floor_div
from lapledger.functions.text import is_non_empty
from lapledger.league.catalog import explode_playlist
from lapledger.league.records import (
    PERSONAL_BEST_KEY,
    VALID,
    deduplicate_drives,
    validate_records,
    valid_records,
)
from lapledger.league.roster import (
    parse_lookup_responses,
    get_member_accounts,
    clean_roster_rows,
    resolve_account_ids,
)
from lapledger.league.scoring import count_map_listings
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint

LATE_AFTER_SECONDS = 86_400


def find_catalog_issues(
    catalog: DataFrame, official_campaigns: DataFrame, map_details: DataFrame
) -> DataFrame:
    """Return one row per issue and subject for unknown UIDs, duplicate listings, and duplicate or missing names."""

    def count_occurrences(
        issue: str, df: DataFrame, subject_col: str, min_count: int = 1
    ) -> DataFrame:
        counts = df.groupBy(subject_col).count().where(f"count >= {min_count}")
        return counts.selectExpr(
            f"'{issue}' AS issue", f"{subject_col} AS subject", "count AS occurrences"
        )

    listed_uids = explode_playlist(official_campaigns).dropna(subset="map_uid")
    unknown_uids = skew_join(
        listed_uids, map_details.select("map_uid").distinct(), "map_uid", "left_anti"
    )
    named_maps = (
        catalog.where(is_non_empty("map_name")).select("map_name", "map_id").distinct()
    )
    issues = [
        count_occurrences("unknown_uid", unknown_uids, "map_uid"),
        count_occurrences("listed_twice", catalog, "map_id", min_count=2),
        count_occurrences("shared_name", named_maps, "map_name", min_count=2),
        count_occurrences(
            "no_name", catalog.where("map_name IS NULL OR map_name = ''"), "map_id"
        ),
    ]
    return reduce(DataFrame.unionByName, issues)


def find_roster_issues(team_list: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per issue and username. For unresolved names, suggest a trimmed, case-insensitive match."""
    account_ids = checkpoint(resolve_account_ids(lookups))
    normalized_name = translate(trim("username"), ascii_uppercase, ascii_lowercase)
    usernames = (
        clean_roster_rows(team_list)
        .groupBy("username", "team")
        .count()
        .groupBy("username")
        .agg(
            expr("sum(count) AS lines"),
            expr("bool_or(team IS NULL) AS no_team"),
            expr("count(team) > 1 AS two_teams"),
            expr("max(count) > 1 AS repeated_line"),
        )
        .join(account_ids, "username", "left")
    )
    shared_id_flags = (
        usernames.dropna(subset="player_id")
        .groupBy("player_id")
        .agg(expr("count(*) > 1 AS shared_id"))
    )
    suggestions = account_ids.groupBy(normalized_name.alias("loose_name")).agg(
        F.min("username").alias("lookalike")
    )
    flagged = skew_join(usernames, shared_id_flags, "player_id", "left").withColumns(
        {"unresolved": isnull("player_id"), "loose_name": normalized_name}
    )
    issue_cols = ["unresolved", "no_team", "two_teams", "repeated_line", "shared_id"]
    return (
        skew_join(flagged, suggestions, "loose_name", "left")
        .unpivot(["username", "lines", "lookalike"], issue_cols, "issue", "applies")
        .where("applies")
        .selectExpr(
            "issue",
            "username",
            "lines",
            "if(issue = 'unresolved', lookalike, NULL) AS suggestion",
        )
    )


def find_reassigned_names(lookups: DataFrame, times: DataFrame) -> DataFrame:
    """Return each former account ID of a username, with its latest lookup and its personal best count."""
    id_groups = parse_lookup_responses(lookups).groupBy(
        "username", col("player_id").alias("former_id")
    )
    history = skew_join(
        id_groups.agg(F.max("lookup_id").alias("last_lookup")),
        resolve_account_ids(lookups),
        "username",
    )
    best_counts = times.groupBy(col("account_id").alias("former_id")).agg(
        count("*").alias("bests_left")
    )
    reassigned = skew_join(
        history.where("former_id <> player_id"), best_counts, "former_id", "left"
    ).fillna({"bests_left": 0})
    return reassigned.select(
        "username", "player_id", "former_id", "last_lookup", "bests_left"
    )


def summarize_fetch_runs(
    raw_records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count total, invalid, new, duplicate and late rows (new but over a day old, by default) per fetch run."""
    row_counts = (
        validate_records(raw_records)
        .groupBy("fetched_at")
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("verdict") != VALID).alias("invalid"),
        )
    )
    lag_seconds = floor_div(
        unix_micros("first_fetched") - unix_micros("driven_at"), MICROS_PER_SECOND
    )
    new_drive_stats = (
        deduplicate_drives(valid_records(raw_records))
        .groupBy(col("first_fetched").alias("fetched_at"))
        .agg(
            count("*").alias("new_drives"),
            count_if(lag_seconds > late_after_seconds).alias("late_drives"),
            F.max(lag_seconds).alias("max_lag"),
        )
    )
    runs = row_counts.join(new_drive_stats, "fetched_at", "left").fillna(
        {"new_drives": 0, "late_drives": 0}
    )
    duplicates_expr = "raw_rows - invalid - new_drives AS repeats"
    return runs.selectExpr(
        "fetched_at",
        "raw_rows",
        "invalid",
        "new_drives",
        duplicates_expr,
        "late_drives",
        "max_lag",
    )


def reconcile_record_counts(
    raw_records: DataFrame, catalog: DataFrame, roster: DataFrame
) -> DataFrame:
    """Break down each map's raw row count by outcome. The six outcome counts sum to `raw_rows`."""
    account_map_counts = (
        deduplicate_drives(valid_records(raw_records))
        .groupBy(PERSONAL_BEST_KEY)
        .agg(F.sum("copies").alias("valid"), count("*").alias("drives"))
    )
    members = get_member_accounts(roster).withColumn("member", lit(True))
    valid_counts = (
        skew_join(account_map_counts, members, "account_id", "left")
        .groupBy("map_id")
        .agg(
            F.sum("valid").alias("valid"),
            F.sum("drives").alias("drives"),
            count("*").alias("bests"),
            count("member").alias("members"),
        )
    )
    counts = raw_records.groupBy("map_id").agg(count("*").alias("raw_rows"))
    counts = (
        counts.join(valid_counts, "map_id", "left")
        .join(count_map_listings(catalog), "map_id", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "map_id",
        "raw_rows",
        "raw_rows - valid AS invalid",
        "valid - drives AS repeats",
        "drives - bests AS superseded",
        "if(listings = 0, bests, 0) AS off_catalog",
        "if(listings = 0, 0, bests - members) AS off_roster",
        "if(listings = 0, 0, members) AS scored",
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog issues that drop maps, inflate points or merge summaries."""
    league = League(spark, data_dir)
    return find_catalog_issues(
        league.catalog, league.table("official_campaigns"), league.table("map_details")
    )


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team list issues that drop or duplicate players, with suggestions for unresolved usernames."""
    league = League(spark, data_dir)
    return find_roster_issues(
        league.table("team_list"), league.table("account_lookups")
    )


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usernames reassigned to another account, whose earlier records no longer count for them."""
    league = League(spark, data_dir)
    return find_reassigned_names(league.table("account_lookups"), league.times)


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, duplicate, invalid and late-arriving row counts for each fetch run."""
    return summarize_fetch_runs(League(spark, data_dir).table("race_records"))


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each map's raw records as invalid, duplicate, superseded, outside the league, or scored."""
    league = League(spark, data_dir)
    return reconcile_record_counts(
        league.table("race_records"), league.catalog, league.roster
    )
