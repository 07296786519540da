"""Team reports: overall standings, medals, head-to-head results and monthly history."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    months_between,
    rank,
    when,
)

from lapledger.functions.instants import utc_month
from lapledger.functions.integers import to_whole_seconds
from lapledger.league.catalog import get_distinct_campaign_maps
from lapledger.league.records import PERSONAL_BEST_KEY
from lapledger.league.roster import get_account_teams, get_team_names
from lapledger.league.scoring import (
    LEAGUE_POINTS_RULE,
    add_ahead_counts,
    count_map_listings,
    join_bests_to_roster,
)
from lapledger.league.season import SEASON_MONTHS, SEASON_START
from lapledger.operators.joins import cross_join_labels, skew_join
from lapledger.plans.league import League, campaign_stats
from lapledger.session import get_static_partition_count
from lapledger.storage.folders import materialize

MEDALS = (4, 3, 2, 1, 0)
MATCHUPS_PER_TASK = 1_000_000
ROLLUP_COLUMNS = ("campaign", "team", "map_level")
ROLLUP_GRAINS = {
    "campaign_team_level": ("campaign", "team", "map_level"),
    "campaign_team": ("campaign", "team"),
    "team_level": ("team", "map_level"),
    "team": ("team",),
    "level": ("map_level",),
    "total": (),
}


def rank_teams(standings: DataFrame) -> DataFrame:
    """Rank teams by total points across all campaigns, and count their outright and shared campaign wins."""
    campaign_results = standings.selectExpr(
        "team",
        "points",
        "points > 0 AND points = max(points) OVER (PARTITION BY campaign) AS on_top",
        "count(*) OVER (PARTITION BY campaign, points) > 1 AS level",
    )
    totals = campaign_results.groupBy("team").agg(
        expr("sum(points) AS points"),
        expr("count_if(points > 0) AS campaigns_scored"),
        expr("count_if(on_top AND NOT level) AS campaigns_won"),
        expr("count_if(on_top AND level) AS campaigns_shared"),
    )
    # Unpartitioned windows are safe here because there is only one row per team.
    return totals.selectExpr(
        "*",
        "bigint(rank() OVER (ORDER BY points DESC)) AS team_rank",
        "max(points) OVER () - points AS behind",
    )


def roll_up_points(scored: DataFrame) -> DataFrame:
    """Aggregate records, distinct players and points at each of `ROLLUP_GRAINS`, pre-aggregating per player."""
    per_player = (
        scored.dropna(subset="team")
        .fillna({"campaign": ""})
        .groupBy(*ROLLUP_COLUMNS, "player_id")
        .agg(count("*").alias("records"), F.sum("points").alias("points"))
    )
    grain = coalesce(
        *(
            when(
                expr(
                    " AND ".join(
                        f"grouping({c}) = {int(c not in group_columns)}"
                        for c in ROLLUP_COLUMNS
                    )
                ),
                name,
            )
            for name, group_columns in ROLLUP_GRAINS.items()
        )
    )
    rollup = per_player.groupingSets(list(ROLLUP_GRAINS.values()), *ROLLUP_COLUMNS).agg(
        grain.alias("grain"),
        F.sum("records").alias("records"),
        count_distinct("player_id").alias("players"),
        F.sum("points").alias("points"),
    )
    return rollup.select("grain", *ROLLUP_COLUMNS, "records", "players", "points")


def count_medals(bests: DataFrame, catalog: DataFrame, roster: DataFrame) -> DataFrame:
    """Count medals per campaign and team, ranking by the best medals first. A player's map counts once per team."""
    entries = skew_join(
        skew_join(bests, get_account_teams(roster), "account_id"),
        get_distinct_campaign_maps(catalog),
        "map_id",
    )
    counts = entries.groupBy("campaign", "team").agg(
        *(
            expr(f"count_if(record_medal = {medal}) AS medal_{medal}")
            for medal in MEDALS
        ),
        expr(f"count_if(record_medal NOT IN {MEDALS}) AS medal_other"),
    )
    medal_window = Window.partitionBy("campaign").orderBy(
        *(desc(f"medal_{medal}") for medal in MEDALS if medal)
    )
    return counts.withColumn("medal_rank", rank().over(medal_window).cast("bigint"))


def expand_by_opponent(
    entry_counts: DataFrame, per_task: int = MATCHUPS_PER_TASK
) -> DataFrame:
    """Explode each (map, team, second) row into one row per `opponent` on its map.

    `is_fastest` flags a team's fastest second on the map. AQE would size partitions before the explode, so they are
    sized here for about `per_task` output rows each. A larger league then gets more tasks rather than larger ones.
    """
    num_rows, num_teams = entry_counts.agg(count("*"), count_distinct("team")).first()
    num_partitions = max(
        get_static_partition_count(entry_counts.sparkSession),
        math.ceil(num_rows * num_teams / per_task),
    )
    by_map = entry_counts.repartition(num_partitions, "map_id").selectExpr(
        "*",
        "second = min(second) OVER (PARTITION BY map_id, team) AS is_fastest",
        "collect_set(team) OVER (PARTITION BY map_id) AS teams",
    )
    return by_map.selectExpr(
        *entry_counts.columns, "is_fastest", "explode(teams) AS opponent"
    )


def count_head_to_head_results(entries: DataFrame) -> DataFrame:
    """Count wins, draws and losses for each pair of teams, over all pairs of their entries on shared maps.

    To avoid generating player pairs, entries are counted per map, team and second, and each count is multiplied by
    the number of slower or tied opponent entries. A team's losses are its opponent's wins.
    """
    entry_counts = entries.groupBy(
        "map_id", "team", to_whole_seconds().alias("second")
    ).agg(count("*").alias("size"))
    opponent_entries = expr("sum(if(team = opponent, size, 0))")
    not_faster_window = Window.partitionBy("map_id", "opponent").orderBy(desc("second"))
    slower_window = not_faster_window.rangeBetween(Window.unboundedPreceding, -1)
    team_pairs = (
        expand_by_opponent(materialize(entry_counts))
        .withColumns(
            {
                "not_faster": opponent_entries.over(not_faster_window),
                "slower": coalesce(opponent_entries.over(slower_window), lit(0)),
            }
        )
        .where("team <> opponent")
        .groupBy("team", "opponent")
        .agg(
            expr("count_if(is_fastest) AS maps"),
            expr("sum(size * slower) AS wins"),
            expr("sum(size * (not_faster - slower)) AS draws"),
        )
    )
    combined_wins = (
        "sum(wins) OVER (PARTITION BY least(team, opponent), greatest(team, opponent))"
    )
    return team_pairs.withColumn("losses", expr(f"{combined_wins} - wins"))


def _count_best_time_intervals(
    records: DataFrame, roster: DataFrame, num_months: int
) -> DataFrame:
    """Count, per map and team, the entries (`tied`) whose best was `second` from month `since` through `until`."""
    monthly_best_exprs = ", ".join(
        f"min(second) FILTER (WHERE month <= {month})" for month in range(num_months)
    )
    bests = (
        records.withColumn("second", to_whole_seconds())
        .groupBy(PERSONAL_BEST_KEY)
        .agg(expr(f"array({monthly_best_exprs}) AS by_month"))
    )
    return (
        join_bests_to_roster(bests, roster)
        .withColumn("second", expr("explode(array_compact(array_distinct(by_month)))"))
        .withColumn("since", expr("int(array_position(by_month, second) - 1)"))
        .withColumn(
            "until",
            expr(f"int({num_months} - array_position(reverse(by_month), second))"),
        )
        .groupBy("map_id", "team", "second", "since", "until")
        .agg(count("*").alias("tied"))
    )


def compute_monthly_standings(
    records: DataFrame,
    catalog: DataFrame,
    roster: DataFrame,
    start: date = SEASON_START,
    num_months: int = SEASON_MONTHS,
) -> DataFrame:
    """Compute each team's points and rank as of each month end, in a single pass over the records."""
    first_month = f"DATE '{start.replace(day=1)}'"
    with_month = records.withColumn(
        "month", months_between(utc_month("driven_at"), expr(first_month)).cast("int")
    )
    # The rank limit is also applied before the shuffle, so each task emits only its fastest seconds per map and month.
    top_seconds = (
        _count_best_time_intervals(with_month, roster, num_months)
        .withColumn("month", expr("explode(sequence(since, until))"))
        .withColumn(
            "step",
            expr("dense_rank() OVER (PARTITION BY map_id, month ORDER BY second)"),
        )
        .where(f"step <= {LEAGUE_POINTS_RULE.podium}")
    )
    tie_groups = add_ahead_counts(top_seconds, ["map_id", "month"])
    points = LEAGUE_POINTS_RULE.points(
        expr("field * listings"), expr("ahead * listings")
    ) * expr("tied * listings")
    totals = (
        tie_groups.join(count_map_listings(catalog), "map_id")
        .groupBy("month", "team")
        .agg(F.sum(points).alias("points"))
    )
    calendar = records.sparkSession.range(num_months, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    filled_totals = (
        cross_join_labels(calendar, get_team_names(roster))
        .join(totals, ["month", "team"], "left")
        .fillna({"points": 0})
    )
    return filled_totals.selectExpr(
        f"add_months({first_month}, month) AS month_start",
        "team",
        "points",
        "bigint(rank() OVER (PARTITION BY month ORDER BY points DESC)) AS team_rank",
        "points - lag(points) OVER (PARTITION BY team ORDER BY month) AS points_change",
    )


def overall_team_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams ranked by points across all campaigns, with their campaign win counts."""
    return rank_teams(campaign_stats(spark, data_dir))


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records, players and points by campaign, team and level, with subtotals for the dashboard."""
    return roll_up_points(League(spark, data_dir).scored_times)


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's medal counts per campaign, ranked by the best medals first."""
    league = League(spark, data_dir)
    return count_medals(league.bests, league.catalog, league.roster)


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, draws and losses for each pair of teams, over all player matchups on catalog maps."""
    league = League(spark, data_dir)
    codes = league.scoring_codes
    entries = skew_join(
        league.coded_times(codes),
        get_account_teams(codes.encode(league.roster)),
        "account_id",
    )
    return count_head_to_head_results(
        skew_join(entries, count_map_listings(codes.encode(league.catalog)), "map_id")
    )


def standings_history(
    spark: SparkSession, data_dir: str, start: date = SEASON_START
) -> DataFrame:
    """Return the overall team standings as of the end of each month of the season."""
    league = League(spark, data_dir)
    return compute_monthly_standings(
        league.records, league.catalog, league.roster, start
    )
