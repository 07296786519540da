"""Sensitivity analysis of the standings: unclaimed points, outlier impact and variation due to map selection."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx

from lapledger.functions.text import is_non_empty
from lapledger.league.catalog import get_distinct_campaign_maps
from lapledger.league.records import get_best_times
from lapledger.league.roster import get_team_names
from lapledger.league.scoring import (
    LEAGUE_POINTS_RULE,
    count_map_listings,
    join_bests_to_roster,
    score_entries,
)
from lapledger.league.standings import join_totals_to_teams
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.reports.maps import FAST_OUTLIER_CONDITION, compute_median_and_mad
from lapledger.storage.folders import checkpoint

# Poisson(1) cumulative probabilities P(X <= k) for k = 0, 1, 2, ..., truncated once within 1e-9 of 1.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def find_unclaimed_points(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each campaign's maps with unfilled scoring positions, and the points a new entry earns in last place."""
    entry_counts = entries.groupBy("map_id").agg(count("*").alias("entries"))
    maps = (
        count_map_listings(catalog)
        .join(entry_counts, "map_id", "left")
        .fillna({"entries": 0})
    )
    last_place_points = LEAGUE_POINTS_RULE.points(
        expr("(entries + 1) * listings"), expr("entries * listings")
    )
    unclaimed = maps.select(
        "map_id", "entries", last_place_points.alias("sure_points")
    ).where("sure_points > 0")
    return skew_join(get_distinct_campaign_maps(catalog), unclaimed, "map_id")


def remove_fast_outliers(records: DataFrame) -> DataFrame:
    """Filter out records that are implausibly fast for their map, so an earlier, slower drive counts instead."""
    map_stats = checkpoint(compute_median_and_mad(checkpoint(get_best_times(records))))
    records_with_stats = skew_join(records, map_stats, "map_id", "left")
    return records_with_stats.where(f"({FAST_OUTLIER_CONDITION}) IS NOT TRUE").select(
        records.columns
    )


def team_points_by_map(scored: DataFrame, roster: DataFrame) -> DataFrame:
    """Sum standings points by map and team. Every team also gets a zero-point row with a null `map_id`."""
    eligible = (
        scored.where(is_non_empty("campaign"))
        .where("points > 0")
        .select("map_id", "username", "points")
    )
    totals = (
        join_totals_to_teams(eligible, roster)
        .groupBy("map_id", "team")
        .agg(F.sum("points").alias("points"))
    )
    return totals.unionByName(
        get_team_names(roster).distinct().withColumn("points", lit(0)),
        allowMissingColumns=True,
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each team's current and hypothetical total and rank, given two `team_points_by_map` results."""
    combined = before.unionByName(
        after.withColumnRenamed("points", "new_points"), allowMissingColumns=True
    )
    totals = (
        combined.groupBy("team")
        .agg(F.sum("points").alias("points"), F.sum("new_points").alias("new_points"))
        .fillna(0)
    )
    # These unpartitioned windows process only one row per team.
    return totals.selectExpr(
        "*",
        "bigint(rank() OVER (ORDER BY points DESC)) AS team_rank",
        "bigint(rank() OVER (ORDER BY new_points DESC)) AS new_rank",
    )


def bootstrap_ranks(points_by_map: DataFrame, num_resamples: int = 200) -> DataFrame:
    """Estimate 90% intervals for each team's points and rank by resampling maps with replacement.

    Uses a Poisson bootstrap: each map's weight is derived from a hash of its ID and the resample number, so all
    resamples are aggregated in one pass and are deterministic across runs.
    """
    weight_expr = " + ".join(
        f"int(chance >= {threshold}D)" for threshold in POISSON_CDF
    )
    resampled_standings = (
        points_by_map.withColumn(
            "resample", expr(f"explode(sequence(1, {num_resamples}))")
        )
        .withColumn("chance", expr("xxhash64(map_id, resample) / pow(2, 64) + 0.5D"))
        .groupBy("resample", "team")
        .agg(
            expr("sum(points) AS points"),
            expr(f"sum(points * ({weight_expr})) AS drawn"),
        )
        .withColumn(
            "place",
            expr("bigint(rank() OVER (PARTITION BY resample ORDER BY drawn DESC))"),
        )
    )
    return resampled_standings.groupBy("team", "points").agg(
        percentile_approx("drawn", 0.05).alias("low_points"),
        percentile_approx("drawn", 0.95).alias("high_points"),
        percentile_approx("place", 0.05).alias("best_rank"),
        percentile_approx("place", 0.95).alias("worst_rank"),
        expr("count_if(place = 1) / count(*) AS title_chance"),
    )


def open_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report maps where any finish earns points because too few members have driven them."""
    league = League(spark, data_dir)
    return find_unclaimed_points(
        join_bests_to_roster(league.times, league.roster), league.catalog
    )


def standings_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how team points and ranks would change if all implausibly fast times were excluded."""
    league = League(spark, data_dir)
    records, catalog, roster = map(
        league.scoring_codes.encode, (league.records, league.catalog, league.roster)
    )
    scenario_times = get_best_times(records), get_best_times(
        remove_fast_outliers(records)
    )
    scenario_scores = (
        score_entries(join_bests_to_roster(times, roster), catalog)
        for times in scenario_times
    )
    return compare_totals(
        *(team_points_by_map(scored, roster) for scored in scenario_scores)
    )


def team_rank_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how sensitive the team rankings are to the selection of maps in the catalog."""
    league = League(spark, data_dir)
    return bootstrap_ranks(team_points_by_map(league.scored_times, league.roster))
