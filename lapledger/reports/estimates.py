"""Approximate aggregations using sketches: bounded-size, mergeable summaries that tasks build independently."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from lapledger.functions.instants import utc_month
from lapledger.league.catalog import get_distinct_campaign_maps
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.storage.folders import resolve_output_folder, overwrite_parquet

# 2^13 HyperLogLog registers: at most 8 KB per sketch, and a standard error of 1.2%.
REACH_SKETCH_PRECISION = 13
# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Each leaderboard has 2^7 = 128 quantile buckets, so a time's rank is within 0.8% of the nearest bucket boundary.
STANDING_BITS = 7
# A frequent-items sketch that tracks m of n items has a count error of at most 3.5 n / m per item.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 256


def build_monthly_reach_sketches(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the accounts that raced each campaign in each month."""
    activity = records.select(
        "map_id",
        utc_month("driven_at").alias("month"),
        xxhash64("account_id").alias("account"),
    )
    grouped = skew_join(
        activity, get_distinct_campaign_maps(catalog), "map_id"
    ).groupBy("campaign", "month")
    return grouped.agg(
        hll_sketch_agg("account", REACH_SKETCH_PRECISION).alias("sketch")
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per campaign and month, and for the 'all' period by merging monthly sketches."""
    monthly = sketches.selectExpr(
        "campaign", "date_format(month, 'yyyy-MM') AS period", "sketch"
    )
    overall = sketches.groupBy("campaign").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(overall).selectExpr(
        "campaign", "period", "hll_sketch_estimate(sketch) AS accounts"
    )


def estimate_time_deciles(times: DataFrame) -> DataFrame:
    """Return each map's exact player count and approximate 10th, 50th and 90th percentile times."""
    deciles = percentile_approx("record_time", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    stats = times.groupBy("map_id").agg(
        count("*").alias("players"), deciles.alias("deciles")
    )
    return stats.selectExpr(
        "map_id",
        "players",
        "deciles[0] AS p10",
        "deciles[1] AS p50",
        "deciles[2] AS p90",
    )


def estimate_percentile_ranks(times: DataFrame) -> DataFrame:
    """Estimate the fraction of players faster than each personal best by binary search over its map's quantiles."""
    num_buckets = 1 << STANDING_BITS
    probabilities = ", ".join(
        f"{bucket / num_buckets}D" for bucket in range(1, num_buckets)
    )
    boundaries = times.groupBy("map_id").agg(
        expr(
            f"percentile_approx(record_time, array({probabilities}), {QUANTILE_ACCURACY}) AS cuts"
        )
    )
    ranked = skew_join(times, boundaries, "map_id").withColumn("passed", lit(0))
    for bit in reversed(range(STANDING_BITS)):
        step = 1 << bit
        ranked = ranked.withColumn(
            "passed",
            expr(f"passed + if(cuts[passed + {step - 1}] < record_time, {step}, 0)"),
        )
    return ranked.selectExpr(*times.columns, f"passed / {num_buckets} AS ahead_share")


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return every key with at least `min_share` of the rows, and no key with less than half that share.

    The count error is at most a quarter of that share. Only sketches are shuffled, and they are merged in two stages
    so that no single task receives a sketch from every partition.
    """
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        df.select(key, (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({key}, {max_items_tracked}) AS sketch"),
            count("*").alias("size"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("size").alias("total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({key}, est_rows)"
    return merged.selectExpr(top_k_expr, "total_rows").where(
        col("est_rows") >= col("total_rows") * (0.75 * min_share)
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct accounts that raced each campaign, monthly and overall, from persisted sketches."""
    league = League(spark, data_dir)
    sketches = build_monthly_reach_sketches(league.records, league.catalog)
    return reach(
        overwrite_parquet(sketches, resolve_output_folder(spark, out, "reach_sketches"))
    )


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of best times on each map."""
    return estimate_time_deciles(League(spark, data_dir).times)


def approx_percentile_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of players ahead of each player on each map, to within one percentage point."""
    return estimate_percentile_ranks(League(spark, data_dir).times)


def approx_busiest_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report maps that account for at least 0.1% of all fetched rows, with estimated counts."""
    return find_heavy_hitters(
        League(spark, data_dir).table("race_records"), "map_id", min_share=0.001
    )
