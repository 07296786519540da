"""League scoring. Points depend only on each map's top-k times, so a full leaderboard sort is never needed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from lapledger.functions.integers import to_whole_seconds
from lapledger.functions.text import map_level
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import top_k
from lapledger.session import fallback_settings
from lapledger.storage.folders import ID_CODEC, PARQUET_CODEC_KEY, materialize

SCORED_COLUMNS = [
    "map_id",
    "map_level",
    "map_name",
    "player_id",
    "username",
    "team",
    "driven_at AS timestamp",
    "record_time",
    "record_medal",
    "campaign",
    "points",
]


@dataclass(frozen=True)
class PointsRule:
    """Scoring rule: an entry earns min(`podium`, field size) points, minus one per faster entry, floored at 0.

    Times tie when they are equal after rounding down to a multiple of `tie_ms`.
    """

    podium: int = 3
    tie_ms: int = 1000

    def __post_init__(self):
        if self.podium < 1 or self.tie_ms < 1:
            raise ValueError("The podium size and the tie width must be at least 1.")

    def points(self, field_size: Column, ahead_count: Column) -> Column:
        """Return the points for an entry with `ahead_count` faster entries on a map with `field_size` entries."""
        return greatest(least(field_size, lit(self.podium)) - ahead_count, lit(0)).cast(
            "bigint"
        )

    def ahead(self, podium_times_col: str = "podium_times") -> Column:
        """Count the podium times that beat `record_time`. Counting beyond the podium would not change the points."""
        faster_flags = (
            f"if(get({podium_times_col}, {index}) div {self.tie_ms} < record_time div {self.tie_ms}, 1, 0)"
            for index in range(self.podium)
        )
        return expr(" + ".join(faster_flags))


LEAGUE_POINTS_RULE = PointsRule()


def compute_podiums(
    entries: DataFrame,
    podium_size: int = LEAGUE_POINTS_RULE.podium,
    group_keys: Sequence[str] = ("map_id",),
) -> DataFrame:
    """Return each map's `podium_size` fastest times, sorted, as `podium_times`, and the non-null count as `field`.

    Ties are broken by one bit of a hash of the record columns. This makes the podiums require the same columns as the
    scored table, so Spark reuses one shuffle of the personal bests for both, and only that bit is passed downstream.
    """
    record_cols = [
        column
        for column in ("record_time", "driven_at", "record_medal")
        if column in entries.columns
    ]
    times = entries.select(
        *group_keys, "record_time", (F.hash(*record_cols) < 0).alias("coin")
    )
    time_aggs = ", ".join(
        f"min(record_time) FILTER (WHERE position = {position})"
        for position in range(1, podium_size + 1)
    )
    fastest = top_k(times, group_keys, ["record_time", "coin"], podium_size)
    return fastest.groupBy(*group_keys).agg(
        expr(f"array({time_aggs}) AS podium_times"), count("*").alias("field")
    )


def add_ahead_counts(buckets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Given `tied` entry counts per `second`, add the count in faster seconds as `ahead` and the total as `field`."""
    by_second = Window.partitionBy(*group_keys).orderBy("second")
    preceding_window = by_second.rangeBetween(Window.unboundedPreceding, -1)
    full_window = by_second.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry_count = F.sum("tied")
    return buckets.withColumns(
        {
            "ahead": coalesce(entry_count.over(preceding_window), lit(0)),
            "field": entry_count.over(full_window),
        }
    )


def aggregate_by_second(
    entries: DataFrame,
    group_keys: Sequence[str] = ("map_id",),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each leaderboard to one row per whole `second` and `split_by` value, then apply `add_ahead_counts`.

    The size of a window partition depends on the map's distinct seconds, not on its number of players.
    """
    grouped = entries.groupBy(
        *group_keys, to_whole_seconds().alias("second"), *split_by
    )
    return add_ahead_counts(
        grouped.agg(count("*").alias("tied"), F.min("record_time").alias("fastest")),
        group_keys,
    )


def count_map_listings(catalog: DataFrame) -> DataFrame:
    """Count the catalog rows per map as `listings`."""
    return catalog.groupBy("map_id").agg(count("*").alias("listings"))


def join_bests_to_roster(bests: DataFrame, roster: DataFrame) -> DataFrame:
    """Join personal bests to the roster, returning one row per matching roster row and dropping non-members."""
    return skew_join(
        bests.withColumnRenamed("account_id", "player_id"), roster, "player_id"
    )


def score_entries(
    entries: DataFrame,
    catalog: DataFrame,
    rule: PointsRule = LEAGUE_POINTS_RULE,
    also: Sequence[str] = (),
    runs: int = 0,
) -> DataFrame:
    """Score each entry once per catalog listing of its map, adding the listing's campaign, map name and level.

    Listing a map twice doubles its field size and every ahead count. This is applied as a multiplier, so podiums are
    joined to the catalog and the large table is joined only once. `also` lists extra catalog columns to keep.

    If `runs` is nonzero, an entry competes from its `first_run` to its `last_run`, and `points` is an array indexed
    by run.
    """

    def build_points_expr(podium_prefix: str) -> Column:
        return rule.points(
            expr(f"{podium_prefix}field * listings"),
            rule.ahead(f"{podium_prefix}podium_times") * col("listings"),
        )

    if runs:
        entries_by_run = entries.withColumn(
            "run", explode(sequence("first_run", "last_run"))
        )
        podiums_by_run = expr(
            "map_from_entries(collect_list(struct(run, struct(podium_times, field)))) AS podiums"
        )
        podiums = (
            compute_podiums(entries_by_run, rule.podium, ["map_id", "run"])
            .groupBy("map_id")
            .agg(podiums_by_run)
        )
        points = array(
            [
                build_points_expr(f"try_element_at(podiums, {run}).")
                for run in range(runs)
            ]
        )
    else:
        podiums = compute_podiums(entries, rule.podium)
        points = build_points_expr("")
    map_stats = count_map_listings(catalog).join(podiums, "map_id")
    listings = catalog.select(
        "map_id", "campaign", "map_name", map_level().alias("map_level"), *also
    )
    scored = skew_join(
        entries, listings.join(map_stats, "map_id"), "map_id"
    ).withColumn("points", points)
    return scored.drop(*map_stats.columns[1:])


def score_members(
    bests: DataFrame,
    catalog: DataFrame,
    roster: DataFrame,
    rule: PointsRule,
    codes: IdCodes | None,
    runs: int = 0,
) -> DataFrame:
    """Join personal bests to the roster and score them with `score_entries`.

    If given, `codes` must cover all three tables. The bests are then shuffled with encoded ids, and the original ids
    are restored from the roster and catalog.
    """
    catalog = catalog.selectExpr("*", "map_id AS listed_id")
    roster = roster.selectExpr("*", "player_id AS member_id")
    if codes:
        bests, catalog, roster = map(codes.encode, (bests, catalog, roster))
    scored = score_entries(
        join_bests_to_roster(bests, roster),
        catalog,
        rule,
        also=["listed_id"],
        runs=runs,
    )
    return scored.drop("map_id", "player_id").withColumnsRenamed(
        {"listed_id": "map_id", "member_id": "player_id"}
    )


def score_league(
    bests: DataFrame,
    catalog: DataFrame,
    roster: DataFrame,
    rule: PointsRule = LEAGUE_POINTS_RULE,
    codes: IdCodes | None = None,
) -> DataFrame:
    """Build the scored fact table of members' personal bests on catalog maps. Non-members are dropped before scoring."""
    return score_members(bests, catalog, roster, rule, codes).selectExpr(
        *SCORED_COLUMNS
    )


def score_runs(
    bests: DataFrame,
    catalog: DataFrame,
    roster: DataFrame,
    rule: PointsRule,
    codes: IdCodes | None,
    runs: int,
) -> list[DataFrame]:
    """Eagerly score the output of `get_bests_across_runs` and return one scored fact table per run.

    Each personal best is joined and materialized once, regardless of how many runs it spans.
    """
    with fallback_settings(bests.sparkSession, {PARQUET_CODEC_KEY: ID_CODEC}):
        scored = materialize(score_members(bests, catalog, roster, rule, codes, runs))
    return [
        scored.where(f"first_run <= {run} AND last_run >= {run}")
        .withColumn("points", col("points")[run])
        .selectExpr(*SCORED_COLUMNS)
        for run in range(runs)
    ]
