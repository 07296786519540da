"""Per-map summaries: the leader, the runner-up and the time gap between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    dense_rank,
    expr,
    lit,
    struct,
)

from lapledger.league.scoring import LEAGUE_POINTS_RULE, PointsRule
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import top_k


def _value_at_position(position: int, column: str) -> Column:
    return expr(f"max({column}) FILTER (WHERE position = {position})")


def compute_map_leaders(bests: DataFrame) -> DataFrame:
    """Return the leader, best time, runner-up and gap per map id.

    `untied` is true unless the runner-up finished in the same whole second as the leader.
    """
    return (
        top_k(bests, ["map_id"], ["record_time", "account_id"], 2)
        .groupBy("map_id")
        .agg(
            _value_at_position(1, "account_id").alias("leader_id"),
            _value_at_position(1, "record_time").alias("best_time"),
            _value_at_position(2, "account_id").alias("second_id"),
            (
                _value_at_position(2, "record_time")
                - _value_at_position(1, "record_time")
            ).alias("gap"),
        )
        .withColumn(
            "untied",
            expr("gap IS NULL OR best_time div 1000 < (best_time + gap) div 1000"),
        )
    )


def aggregate_leaderboards(
    entries: DataFrame,
    catalog: DataFrame,
    rule: PointsRule,
    per_listing: bool,
    codes: IdCodes | None = None,
) -> DataFrame:
    """For each listing of a played map, return the top two entries as `heads` and run-length encoded points as `runs`.

    For each map, a task shuffles only two entries and one count per second, and the entries themselves are never
    joined. Set `per_listing` if the entries are already repeated for each listing of their map, as in the scored
    table. If given, `codes` must cover both tables, and only the listings then carry the string map id.
    """
    map_key = codes.code("map_id") if codes else col("map_id")
    entries = entries.withColumn("board", map_key)
    map_window = Window.partitionBy("board")
    entry_cols = ["record_time", "player_id", "username", "team", "record_medal"]
    top_two = entries.withColumn(
        "place", dense_rank().over(map_window.orderBy(*entry_cols))
    ).where("place <= 2")
    top_entries = top_two.groupBy("board").agg(
        collect_set(struct(*entry_cols)).alias("heads")
    )
    bucket_counts = entries.groupBy(
        "board", expr(f"record_time div {rule.tie_ms} AS second")
    ).count()
    map_stats = bucket_counts.groupBy("board").agg(
        expr(
            f"slice(sort_array(collect_list(struct(second, count))), 1, {rule.podium}) AS seconds"
        ),
        F.sum("count").alias("field"),
    )
    listings = catalog.select(map_key.alias("board"), "map_id", "map_name", "campaign")
    listing_counts = listings.groupBy("board").agg(count("*").alias("listings"))
    # The aggregates are already partitioned by map, so these joins shuffle only the listings.
    played_listings = (
        listings.join(listing_counts, "board")
        .join(top_entries, "board")
        .join(map_stats, "board")
    )
    count_multiplier, size_divisor = (
        (lit(1), "listings") if per_listing else (col("listings"), "1")
    )
    bucket_sizes = [
        f"coalesce(get(seconds, {index}).count, 0)" for index in range(rule.podium)
    ]
    point_runs = [
        struct(
            rule.points(
                col("field") * count_multiplier,
                expr(" + ".join(["0", *bucket_sizes[:index]])) * count_multiplier,
            ).alias("points"),
            expr(f"({size}) div {size_divisor} AS size"),
        )
        for index, size in enumerate(
            [*bucket_sizes, " - ".join(["field", *bucket_sizes])]
        )
    ]
    best_second = expr("seconds[0].second AS best_second")
    return played_listings.select(
        "map_id",
        "map_name",
        "campaign",
        "heads",
        best_second,
        array(point_runs).alias("runs"),
    )


def merge_leaderboards_by_name(
    entries: DataFrame,
    catalog: DataFrame,
    rule: PointsRule = LEAGUE_POINTS_RULE,
    per_listing: bool = False,
    codes: IdCodes | None = None,
) -> DataFrame:
    """Return, per played map name, the top two scored rows (`heads`) and all points in finishing order (`points_str`).

    Points never increase down a leaderboard, so a string such as `3,3,1,0,0` can be built by expanding each listing's
    run-length encoded points.
    """
    leaderboards = aggregate_leaderboards(
        entries, catalog, rule, per_listing, codes
    ).where("map_name IS NOT NULL")
    points_expr = f"runs[int(head.record_time div {rule.tie_ms} > best_second)].points"
    # `heads` has at most two entries per map, so a boolean flag is enough to sort them by player id.
    tiebreaker_expr = (
        "exists(heads, other -> other.player_id < head.player_id) AS later_id"
    )
    entry_fields = f"map_id, head.record_time, {tiebreaker_expr}, campaign, head.username, head.record_medal, {points_expr} AS points"
    run_fields = "map_id, -run.points AS descending, run.points, run.size"
    sorted_entries = f"sort_array(flatten(collect_list(transform(heads, head -> struct({entry_fields})))))"
    sorted_runs = f"sort_array(flatten(collect_list(transform(filter(runs, run -> run.size > 0), run -> struct({run_fields})))))"
    expand_run = (
        "run -> concat(repeat(concat(run.points, ','), int(run.size - 1)), run.points)"
    )
    return leaderboards.groupBy("map_name").agg(
        expr(f"slice({sorted_entries}, 1, 2) AS heads"),
        expr(f"array_join(transform({sorted_runs}, {expand_run}), ',') AS points_str"),
    )


def summarize_played_maps(leaderboards: DataFrame) -> DataFrame:
    """Return one summary per played map name. Maps that share a name are merged in id order, so `gap` can be negative."""
    return leaderboards.selectExpr(
        "*", "heads[0] AS leader", "get(heads, 1) AS second"
    ).selectExpr(
        "map_name",
        "leader.campaign",
        "leader.username",
        "leader.record_time AS best_time",
        "leader.record_medal",
        "leader.points",
        "second.username AS second_user",
        "second.record_time - leader.record_time AS gap",
        "second IS NOT NULL AS multi_user",
        "leader.points > coalesce(second.points, 0) AS untied",
        "points_str",
    )


def add_unplayed_maps(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the summaries onto the catalog by map name and campaign, leaving nulls for unmatched rows."""
    return skew_join(
        catalog.select("map_name", "campaign"),
        summaries,
        ["map_name", "campaign"],
        "left",
    )


def summarize_catalog(
    entries: DataFrame,
    catalog: DataFrame,
    rule: PointsRule = LEAGUE_POINTS_RULE,
    per_listing: bool = True,
    codes: IdCodes | None = None,
) -> DataFrame:
    """Build the published map summary from the scored table or, if `per_listing` is false, from the members' entries.

    Null strings are replaced with empty strings; numeric and boolean nulls are preserved.
    """
    return add_unplayed_maps(
        summarize_played_maps(
            merge_leaderboards_by_name(entries, catalog, rule, per_listing, codes)
        ),
        catalog,
    ).fillna("")
