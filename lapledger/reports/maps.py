"""Per-map reports: leaderboards, time distributions, medals and author performance."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from lapledger.functions.integers import to_whole_seconds
from lapledger.league.scoring import LEAGUE_POINTS_RULE, aggregate_by_second
from lapledger.league.summaries import compute_map_leaders
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.operators.ranks import MEDIAN, quantiles
from lapledger.plans.league import League
from lapledger.storage.csv_files import overwrite_csv
from lapledger.storage.folders import checkpoint, resolve_output_folder

LEADERBOARD_ORDER = ["map_id", "record_time", "account_id"]
FAST_OUTLIER_CONDITION = (
    "spread > 0 AND median_time - record_time > try_multiply(spread, 6)"
)


def leaderboards(times: DataFrame) -> DataFrame:
    """Return personal bests with rank, points and gap to the leader, numbered and sorted by map, time and account."""
    second_buckets = aggregate_by_second(times).withColumn(
        "fastest", expr("min(fastest) OVER (PARTITION BY map_id)")
    )
    ranked = skew_join(
        times.withColumn("second", to_whole_seconds()),
        second_buckets,
        ["map_id", "second"],
    )
    scored = ranked.withColumn(
        "points", LEAGUE_POINTS_RULE.points(col("field"), col("ahead"))
    ).selectExpr(
        "map_id",
        "account_id",
        "record_time",
        "field AS players",
        "ahead + 1 AS second_rank",
        "points",
        "record_time - fastest AS behind_ms",
    )
    numbered = with_global_row_number(scored, LEADERBOARD_ORDER, "line_no")
    return numbered.select("map_id", "account_id", "line_no", *scored.columns[2:])


def summarize_by_id(times: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one summary row per distinct catalog map ID, including unplayed maps."""
    points_awarded = col("tied") * LEAGUE_POINTS_RULE.points(col("field"), col("ahead"))
    map_totals = (
        aggregate_by_second(times)
        .groupBy("map_id")
        .agg(
            F.sum("tied").alias("players"),
            F.sum(points_awarded).alias("points_awarded"),
        )
    )
    return (
        catalog.select("map_id")
        .distinct()
        .join(map_totals.join(compute_map_leaders(times), "map_id"), "map_id", "left")
        .fillna({"players": 0, "points_awarded": 0})
        .select(
            "map_id",
            "players",
            "leader_id",
            "best_time",
            "second_id",
            "gap",
            "untied",
            "points_awarded",
        )
    )


def summarize_author_results(favorites: DataFrame, times: DataFrame) -> DataFrame:
    """Count each author's maps, the other accounts that drove them, and how often the author leads those accounts."""
    authored_maps = (
        favorites.select("author", "map_id").dropna(subset="author").distinct()
    )
    map_stats = times.groupBy("map_id").agg(
        count("*").alias("players"), F.min("record_time").alias("fastest")
    )
    results = (
        skew_join(times, skew_join(authored_maps, map_stats, "map_id"), "map_id")
        .withColumn("is_contested", expr("account_id = author AND players > 1"))
        .groupBy("author")
        .agg(
            expr("count(DISTINCT nullif(account_id, author)) AS visitors"),
            expr("count_if(is_contested) AS contested"),
            count_if(
                col("is_contested")
                & (to_whole_seconds() == to_whole_seconds("fastest"))
            ).alias("led"),
        )
    )
    map_counts = authored_maps.groupBy("author").agg(count("*").alias("maps"))
    return (
        map_counts.join(results, "author", "left")
        .fillna(0)
        .withColumn("lead_share", try_divide("led", "contested"))
    )


def compute_time_distribution(times: DataFrame) -> DataFrame:
    """Compute exact quartiles, min, max and mean of each map's best times, and count players tied to the second."""
    quartiles = quantiles(
        times,
        ["map_id"],
        "record_time",
        p25=Fraction(1, 4),
        p50=MEDIAN,
        p75=Fraction(3, 4),
    )
    second_buckets = times.groupBy("map_id", to_whole_seconds()).agg(
        expr("count(*) AS tied"),
        expr("min(record_time) AS fastest"),
        expr("max(record_time) AS slowest"),
        expr("sum(double(record_time)) AS total_time"),
    )
    map_stats = second_buckets.groupBy("map_id").agg(
        expr("sum(tied) AS players"),
        expr("min(fastest) AS fastest"),
        expr("max(slowest) AS slowest"),
        expr("sum(total_time) / sum(tied) AS mean_time"),
        expr("sum(if(tied > 1, tied, 0)) AS tied_players"),
    )
    return map_stats.join(quartiles, "map_id").select(
        "map_id",
        "players",
        "fastest",
        "p25",
        "p50",
        "p75",
        "slowest",
        "mean_time",
        "tied_players",
    )


def compute_median_and_mad(times: DataFrame, min_players: int = 10) -> DataFrame:
    """Compute `median_time` and the median absolute deviation (MAD, as `spread`) for maps with enough players."""
    medians = quantiles(times, ["map_id"], "record_time", median_time=MEDIAN).where(
        col("size") >= min_players
    )
    deviations = skew_join(times, checkpoint(medians), "map_id").selectExpr(
        "map_id", "median_time", "abs(record_time - median_time) AS deviation"
    )
    return quantiles(
        deviations, ["map_id", "median_time"], "deviation", spread=MEDIAN
    ).drop("size")


def find_fast_outliers(times: DataFrame) -> DataFrame:
    """Return personal bests matching `FAST_OUTLIER_CONDITION`, with the number of MADs below the median as `score`."""
    times = checkpoint(times)
    outliers = skew_join(times, compute_median_and_mad(times), "map_id").where(
        FAST_OUTLIER_CONDITION
    )
    return outliers.withColumn("score", expr("(median_time - record_time) / spread"))


def compute_medal_ranges(drives: DataFrame) -> DataFrame:
    """Compute the time range per map and medal, and count drives slower than one with a lower medal."""
    keys = ["map_id", "record_medal"]
    lower_medal_window = (
        Window.partitionBy("map_id")
        .orderBy("record_medal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = (
        drives.groupBy(keys)
        .agg(F.min("record_time").alias("fastest"))
        .select(*keys, F.min("fastest").over(lower_medal_window).alias("fastest_lower"))
    )
    return (
        skew_join(drives, thresholds, keys)
        .groupBy(keys)
        .agg(
            expr("count(*) AS drives"),
            expr("min(record_time) AS fastest"),
            expr("max(record_time) AS slowest"),
            expr("count_if(record_time > fastest_lower) AS conflicts"),
        )
    )


def leaderboard_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score every account on every map and export the leaderboards as CSV, globally sorted in file name order."""
    return overwrite_csv(
        leaderboards(League(spark, data_dir).times),
        resolve_output_folder(spark, out, "leaderboards"),
    )


def map_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize maps by ID, so same-name maps stay separate and duplicate listings do not inflate player counts."""
    league = League(spark, data_dir)
    return summarize_by_id(league.member_times, league.catalog)


def author_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many players drive each author's maps, and how often the author leads on them."""
    league = League(spark, data_dir)
    return summarize_author_results(league.table("favorite_list"), league.times)


def map_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of best times on each map, including whole-second ties."""
    return compute_time_distribution(League(spark, data_dir).times)


def suspicious_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that are implausibly fast for their map, for referee review."""
    return find_fast_outliers(League(spark, data_dir).times)


def medal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range for each map and medal, and count medals that are inconsistent with the times."""
    return compute_medal_ranges(League(spark, data_dir).drives)
