"""What-if reports: alternative scoring rules, removing a player, faster laps and rebalanced teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr

from lapledger.functions.integers import to_whole_seconds
from lapledger.league.roster import get_team_names
from lapledger.league.scoring import (
    LEAGUE_POINTS_RULE,
    PointsRule,
    count_map_listings,
    join_bests_to_roster,
    compute_podiums,
    aggregate_by_second,
)
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number, top_k
from lapledger.plans.league import League

RULE_VARIANTS = tuple(
    PointsRule(podium, tie_ms) for podium in (3, 5, 10) for tie_ms in (1, 100, 1000)
)


def compare_rules(
    times: DataFrame,
    catalog: DataFrame,
    roster: DataFrame,
    rules: Sequence[PointsRule] = RULE_VARIANTS,
) -> DataFrame:
    """Compute each team's points and rank under every rule in a single pass, using the largest podium."""
    entries = join_bests_to_roster(times, roster)
    podiums = count_map_listings(catalog).join(
        compute_podiums(entries, max(rule.podium for rule in rules)), "map_id"
    )
    listings = col("listings")
    field_size = expr("field * listings")
    points_exprs = (
        F.sum(rule.points(field_size, rule.ahead() * listings) * listings)
        for rule in rules
    )
    totals = (
        skew_join(entries, podiums, "map_id")
        .groupBy("team")
        .agg(array(*points_exprs).alias("earned"))
    )
    stack_args = ", ".join(
        f"{rule.podium}L, {rule.tie_ms}L, coalesce(earned[{index}], 0)"
        for index, rule in enumerate(rules)
    )
    return (
        get_team_names(roster)
        .distinct()
        .join(totals, "team", "left")
        .selectExpr(
            "team", f"stack({len(rules)}, {stack_args}) AS (podium, bucket_ms, points)"
        )
        .selectExpr(
            "podium",
            "bucket_ms",
            "team",
            "points",
            "bigint(rank() OVER (PARTITION BY podium, bucket_ms ORDER BY points DESC)) AS team_rank",
        )
    )


def compute_marginal_values(
    times: DataFrame, catalog: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute each player's own points for a team, and the points the team would lose if they left the league.

    This avoids rescoring. Removing a player reduces the field size, and the `ahead` count of slower rows, by the
    player's row count. It empties at most one one-second bucket, so only a map's fastest few buckets can be affected.
    """
    entries = join_bests_to_roster(times, roster)
    top_seconds = (
        aggregate_by_second(entries, split_by=["team"])
        .withColumn(
            "step", expr("dense_rank() OVER (PARTITION BY map_id ORDER BY second)")
        )
        .where(f"step <= {LEAGUE_POINTS_RULE.podium + 1}")
        .drop("fastest", "step")
    )
    roster_counts = (
        roster.groupBy(col("player_id").alias("account_id"), "team")
        .agg(count("*").alias("team_seats"))
        .withColumn("seats", expr("sum(team_seats) OVER (PARTITION BY account_id)"))
        .dropna(subset="team")
    )
    player_times = skew_join(
        skew_join(times, roster_counts, "account_id"),
        count_map_listings(catalog),
        "map_id",
    )
    joined = skew_join(
        player_times.withColumn("own_second", to_whole_seconds()),
        top_seconds,
        ["map_id", "team"],
        "left",
    )

    own_rows = expr("if(second = own_second, team_seats, 0) * listings")
    team_rows = expr("tied * listings")
    points_before = LEAGUE_POINTS_RULE.points(
        expr("field * listings"), expr("ahead * listings")
    )
    points_after = LEAGUE_POINTS_RULE.points(
        expr("(field - seats) * listings"),
        expr("(ahead - if(own_second < second, seats, 0)) * listings"),
    )
    return (
        joined.groupBy("team", col("account_id").alias("player_id"))
        .agg(
            F.sum(own_rows * points_before).alias("own_points"),
            F.sum(
                team_rows * points_before - (team_rows - own_rows) * points_after
            ).alias("team_loss"),
        )
        .fillna(0)
    )


def find_nearest_targets(
    times: DataFrame, num_targets: int = 3, rule: PointsRule = LEAGUE_POINTS_RULE
) -> DataFrame:
    """Find the `num_targets` maps where each player is closest to gaining points by tying the next podium time."""
    trailing_times = (
        skew_join(times, compute_podiums(times, rule.podium), "map_id")
        .withColumn("ahead", rule.ahead())
        .where("ahead > 0")
    )
    targets = trailing_times.select(
        col("account_id").alias("player_id"),
        "map_id",
        "record_time",
        rule.points(col("field"), col("ahead")).alias("points"),
        expr(
            f"(get(podium_times, ahead - 1) div {rule.tie_ms} + 1) * {rule.tie_ms} - 1 AS target_time"
        ),
    ).withColumn("needed_ms", expr("record_time - target_time"))
    nearest_targets = top_k(
        targets, ["player_id"], ["needed_ms", "map_id"], num_targets, "pick"
    )
    return nearest_targets.select("player_id", "pick", *targets.columns[1:])


def snake_draft_teams(
    scored: DataFrame, roster: DataFrame, num_teams: int = 8
) -> DataFrame:
    """Assign players to teams with a snake draft ordered by points.

    Each round gives every team one player, so team sizes differ by at most one, and total strengths by at most
    the strength of the best player.
    """
    points = scored.select("player_id", "points").unionByName(
        roster.selectExpr("player_id", "0L AS points")
    )
    strengths = points.groupBy("player_id").agg(F.sum("points").alias("strength"))
    draft_order = with_global_row_number(
        strengths, [desc("strength"), "player_id"], "turn"
    )
    cycle_offset = f"(turn - 1) % {2 * num_teams}"
    return draft_order.selectExpr(
        "player_id",
        "strength",
        f"least({cycle_offset} + 1, {2 * num_teams} - {cycle_offset}) AS new_team",
    )


def scoring_rule_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams under podium sizes of 3, 5 and 10 and tie buckets of 1, 100 and 1,000 milliseconds."""
    league = League(spark, data_dir)
    return compare_rules(league.times, league.catalog, league.roster)


def player_marginal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net points each team would lose without each of its players."""
    league = League(spark, data_dir)
    return compute_marginal_values(league.times, league.catalog, league.roster)


def next_point_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three catalog maps on which each member needs the smallest improvement to earn more points."""
    return find_nearest_targets(League(spark, data_dir).counting_times)


def balanced_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the league's players to eight new teams of nearly equal size and strength."""
    league = League(spark, data_dir)
    return snake_draft_teams(league.scored_times, league.roster)
