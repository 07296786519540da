"""Map difficulty and player skill, estimated by modelling each time as a map factor multiplied by an account factor."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lapledger.functions.instants import in_utc
from lapledger.league.season import HOLDOUT_START
from lapledger.operators.joins import skew_join
from lapledger.operators.ranks import MEDIAN, quantiles
from lapledger.operators.salting import prepartitioned
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint

# Times further than this from the map's median, in natural-log units, are excluded as outliers (crashes or cheats).
MAX_PLAUSIBLE_DEVIATION = 0.4
CHECKPOINT_INTERVAL = 3


def fit_effects(
    observations: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Decompose `y` into an `effect` per map and per account by alternating means, each with its count of `bests`.

    Account effects start at 0 and are shrunk towards it by one pseudo-observation. `observations` should be
    checkpointed. It is partitioned once by map and once by account; after that only effects and partial sums are shuffled.
    """
    if iterations < 1:
        raise ValueError("The fit needs at least one iteration.")
    account_effects = (
        observations.select("account_id").distinct().withColumn("effect", lit(0.0))
    )
    bests_count = count("*").alias("bests")
    with (
        prepartitioned(observations, "account_id", salt_by="map_id") as join_on_account,
        prepartitioned(observations, "map_id", salt_by="account_id") as join_on_map,
    ):
        for remaining in reversed(range(iterations)):
            map_effects = (
                join_on_account(account_effects)
                .groupBy("map_id")
                .agg(expr("avg(y - effect) AS effect"), bests_count)
            )
            if remaining == 0:
                map_effects = checkpoint(map_effects)
            shrunk_mean = expr("sum(y - effect) / (count(*) + 1) AS effect")
            account_effects = (
                join_on_map(map_effects)
                .groupBy("account_id")
                .agg(shrunk_mean, bests_count)
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                account_effects = checkpoint(account_effects)
    return map_effects, account_effects


def fit_skill_and_difficulty(times: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit a `factor` per map (its typical time in milliseconds) and per account (a multiplier on that time)."""
    observations = checkpoint(
        times.selectExpr("map_id", "account_id", "ln(record_time) AS y")
    )
    map_effects, account_effects = fit_effects(observations, iterations)
    factor_expr = "exp(effect) AS factor"
    return map_effects.selectExpr(
        "'map' AS kind", "map_id AS entity_id", "bests", factor_expr
    ).unionByName(
        account_effects.selectExpr(
            "'account' AS kind", "account_id AS entity_id", "bests", factor_expr
        )
    )


class PaceModel:
    """Outlier-robust model of expected times: each map's median, adjusted by effects fitted to plausible times."""

    def __init__(self, times: DataFrame, iterations: int = 2):
        self.medians = checkpoint(
            quantiles(
                times, ["map_id"], "record_time", median_time=MEDIAN
            ).withColumnRenamed("size", "map_bests")
        )
        deviations = skew_join(times, self.medians, "map_id").selectExpr(
            "map_id", "account_id", "ln(record_time / median_time) AS y"
        )
        map_effects, account_effects = fit_effects(
            checkpoint(deviations.where(F.abs("y") <= MAX_PLAUSIBLE_DEVIATION)),
            iterations,
        )
        self.maps = map_effects.selectExpr("map_id", "effect AS map_effect")
        self.accounts = account_effects.selectExpr(
            "account_id", "effect AS account_effect"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_time`, `median_time` and `map_bests` to (map, account) pairs, dropping those with unseen maps."""
        with_map_effects = skew_join(
            pairs, self.medians.join(self.maps, "map_id", "left"), "map_id"
        )
        predicted_time = expr(
            "median_time * exp(coalesce(map_effect, 0) + coalesce(account_effect, 0))"
        )
        with_effects = skew_join(with_map_effects, self.accounts, "account_id", "left")
        return with_effects.withColumn("predicted_time", predicted_time).drop(
            "map_effect", "account_effect"
        )


def backtest_times(
    bests: DataFrame, cutoff: datetime = HOLDOUT_START, min_bests: int = 3
) -> DataFrame:
    """Train on bests before `cutoff` and predict the rest, for maps and accounts with at least `min_bests` training rows."""
    bests = checkpoint(
        bests.withColumn("old", col("driven_at") < in_utc(cutoff)).drop(
            "driven_at", "record_medal"
        )
    )
    training = bests.where("old").drop("old")
    eligible_accounts = (
        training.groupBy("account_id").count().where(col("count") >= min_bests)
    )
    holdout = skew_join(
        bests.where("NOT old"), eligible_accounts, "account_id", "left_semi"
    )
    predictions = (
        PaceModel(training).predict(holdout).where(col("map_bests") >= min_bests)
    )
    return predictions.selectExpr(
        "map_id",
        "account_id",
        "record_time AS actual_time",
        "median_time AS baseline_time",
        "predicted_time",
    )


def skill_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate map difficulty and player skill jointly, accounting for players racing different maps."""
    league = League(spark, data_dir)
    return league.record_codes.decode(
        fit_skill_and_difficulty(league.coded_times(league.record_codes)), "entity_id"
    )


def predict_record_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the bests from `cutoff` onwards using earlier ones, with the map's median as a baseline."""
    return backtest_times(League(spark, data_dir).bests, cutoff)
