"""Find accounts with similar map sets using MinHash LSH, avoiding an all-pairs comparison.

Two accounts become a candidate pair only if a whole band of their MinHash values matches, which is unlikely if they
share just a few popular maps. The number of bands is chosen for a false negative rate of at most 0.5% at the minimum
Jaccard similarity, and far less for more similar pairs. Every returned pair is verified exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from lapledger.functions.evaluation import evaluate_once
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import split_by_bloom_filter, skew_join
from lapledger.operators.ordering import top_k
from lapledger.plans.league import League
from lapledger.session import get_static_partition_count
from lapledger.storage.folders import checkpoint

MIN_OVERLAP = Fraction(3, 5)
BAND_WIDTH = 6
MAX_FALSE_NEGATIVE_RATE = 0.005
INITIAL_ROUND_SIZE = 8
ROUND_GROWTH_FACTOR = 8
# Each map sets a bit in its account's bitmask. A bit missing from the other mask implies at least one unshared map.
OVERLAP_UPPER_BOUND_EXPR = "least(maps - bit_count(mask & ~match_mask), match_maps - bit_count(match_mask & ~mask))"


def _meets_min_overlap(shared_expr: str, min_overlap: Fraction) -> str:
    """Build a SQL predicate for Jaccard similarity >= `min_overlap`, given the number of shared maps.

    The set sizes are read from the `maps` and `match_maps` columns.
    """
    return f"({shared_expr}) * {min_overlap.denominator} >= (maps + match_maps - ({shared_expr})) * {min_overlap.numerator}"


def compute_lsh_buckets(
    account_maps: DataFrame,
    min_overlap: Fraction = MIN_OVERLAP,
    map_hash: str = "xxhash64(map_id)",
) -> DataFrame:
    """Return each account's LSH `bucket` per band with the bucket's account `count`, excluding singleton buckets.

    Rows are repartitioned by account first, so the hundreds of MinHash values per account are never shuffled.
    """
    collision_prob = float(min_overlap) ** BAND_WIDTH
    num_bands = (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, 1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    minhashes = ", ".join(
        f"min(xxhash64(map_hash, band, {index}))" for index in range(BAND_WIDTH)
    )
    banded = (
        account_maps.selectExpr("account_id", f"{map_hash} AS map_hash")
        .repartition(
            get_static_partition_count(account_maps.sparkSession), "account_id"
        )
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    )
    buckets = checkpoint(
        banded.groupBy("account_id", "band")
        .agg(expr(f"xxhash64({minhashes}) AS bucket"))
        .drop("band")
    )
    shared_buckets = checkpoint(buckets.groupBy("bucket").count().where("count > 1"))
    prefiltered, _ = split_by_bloom_filter(buckets, shared_buckets, ["bucket"])
    return skew_join(prefiltered, shared_buckets, "bucket")


def _verify_candidates(candidates: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Compute the exact Jaccard similarity (`overlap`) of candidate pairs and keep those that reach `min_overlap`."""
    return (
        candidates.withColumn(
            "shared_maps",
            evaluate_once(expr("bigint(size(array_intersect(map_set, match_set)))")),
        )
        .where(_meets_min_overlap("shared_maps", min_overlap))
        .withColumn("overlap", expr("shared_maps / (maps + match_maps - shared_maps)"))
        .select("account_id", "match_id", "shared_maps", "overlap")
    )


def find_similar_accounts(
    visits: DataFrame,
    max_matches: int = 5,
    min_maps: int = 10,
    min_overlap: Fraction = MIN_OVERLAP,
    first_wave: int = INITIAL_ROUND_SIZE,
    codes: IdCodes | None = None,
) -> DataFrame:
    """Find up to `max_matches` similar accounts for each account. `visits` has one row per account and map.

    Each bucket is searched in rounds of growing size, starting at `first_wave`, and an account stops searching once
    it has enough matches. A large bucket of near-duplicates thus finishes in one small round, without truncating
    buckets for other accounts. Rows carry their map sets, so pairs are verified in the join stage and only true
    matches are shuffled. Pass `codes` if `visits` is already encoded.
    """
    codes = codes or IdCodes.covering(visits)
    mask_col = expr("bit_or(shiftleft(1L, pmod(hash(map_id), 64))) AS mask")
    profiles = (
        codes.encode(visits)
        .groupBy("account_id")
        .agg(
            count("*").alias("maps"),
            mask_col,
            expr("sort_array(collect_list(map_id)) AS map_set"),
        )
        .where(col("maps") >= min_maps)
    )
    hashed_profiles = codes.decode(
        profiles.withColumn("lot", col("account_id")), "lot"
    ).withColumn("lot", F.hash("lot"))
    profiles = checkpoint(codes.to_ranks(hashed_profiles, "account_id"))
    account_maps = profiles.selectExpr("account_id", "explode(map_set) AS map_id")
    bucketed = checkpoint(
        compute_lsh_buckets(account_maps, min_overlap, map_hash="map_id").join(
            profiles, "account_id"
        )
    )
    lsh_index = bucketed.selectExpr(
        "bucket",
        "account_id AS match_id",
        "maps AS match_maps",
        "mask AS match_mask",
        "map_set AS match_set",
        "floor(count * (lot / pow(2, 32) + 0.5D)) AS turn",
    )
    max_offset = lsh_index.selectExpr("coalesce(max(turn), 0)").first()[0]

    def find_matches(pending: DataFrame, start: int, end: int) -> DataFrame:
        batch = lsh_index.where(col("turn").between(start, end - 1))
        prefilter = f"account_id <> match_id AND {_meets_min_overlap(OVERLAP_UPPER_BOUND_EXPR, min_overlap)}"
        return _verify_candidates(
            skew_join(pending, batch, "bucket").where(prefilter), min_overlap
        )

    def select_top_matches(matches: DataFrame) -> DataFrame:
        return checkpoint(
            top_k(
                matches.distinct(),
                ["account_id"],
                [desc("overlap"), "match_id"],
                max_matches,
            )
        )

    pending, offset = bucketed, first_wave
    top_matches = select_top_matches(find_matches(pending, 0, offset))
    while offset <= max_offset:
        completed = top_matches.where(col("position") == max_matches).select(
            "account_id"
        )
        pending = checkpoint(
            skew_join(
                pending.where(col("count") > offset),
                completed,
                "account_id",
                "left_anti",
            )
        )
        new_matches = find_matches(pending, offset, offset * ROUND_GROWTH_FACTOR)
        top_matches = select_top_matches(
            top_matches.drop("position").unionByName(new_matches)
        )
        offset *= ROUND_GROWTH_FACTOR
    return codes.from_ranks(top_matches.drop("position"), "account_id", "match_id")


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five opponents with a map-set Jaccard similarity of at least 60% for each player with 10+ maps."""
    league = League(spark, data_dir)
    return find_similar_accounts(
        league.coded_times(league.record_codes), codes=league.record_codes
    )
