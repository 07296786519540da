"""Player segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_distinct, lit

from lapledger.functions.instants import epoch_day
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint

FEATURE_EXPRESSIONS = ("ln(maps)", "ln(active_days)", "mean_medal")


def build_player_profiles(drives: DataFrame) -> DataFrame:
    """Compute each account's distinct map count, number of active days and mean medal."""
    return drives.groupBy("account_id").agg(
        count_distinct("map_id").alias("maps"),
        count_distinct(epoch_day("driven_at")).alias("active_days"),
        avg("record_medal").alias("mean_medal"),
    )


def segment_players(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster accounts on their standardized features and add a 1-based `segment` column."""
    profiles = checkpoint(profiles)
    stat_exprs = (
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        for expr in FEATURE_EXPRESSIONS
    )
    stats = profiles.selectExpr(*stat_exprs).first()
    scaled_cols = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(FEATURE_EXPRESSIONS, stats, strict=True)
        if stddev
    ]
    if not scaled_cols:
        return profiles.withColumn("segment", lit(1).cast("bigint"))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df)
    return model.transform(features_df).selectExpr(
        *profiles.columns, "bigint(prediction + 1) AS segment"
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five segments by map count, active days and mean medal."""
    return segment_players(build_player_profiles(League(spark, data_dir).drives))
