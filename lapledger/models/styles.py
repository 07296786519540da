"""Map style embeddings, learned from which players are unusually fast or slow on each map.

An account's time residual on a map is modelled as the dot product of the account's preference vector and the map's
style vector, and fitted by alternating least squares (ALS). MLlib's ALS gathers all ratings of an item in one task.
Here the normal equations are plain sums, so skewed map and account keys are distributed like any other key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, sqrt

from lapledger.models.pace import MAX_PLAUSIBLE_DEVIATION, PaceModel
from lapledger.operators.codes import IdCodes
from lapledger.operators.regression import ridge_over_edges
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint

# Residuals are scaled to units of 4% of the predicted time and clipped to +/-2.5 units.
TYPICAL_RESIDUAL = 0.04
MAX_SCALED_RESIDUAL = 2.5
RIDGE_PENALTY = 6.0


def compute_time_residuals(times: DataFrame) -> DataFrame:
    """Compute each best time's scaled residual (`edge`): positive if faster than predicted, 0 if implausible."""
    residuals = (
        PaceModel(times)
        .predict(times)
        .withColumn("gain", expr("ln(predicted_time / record_time)"))
    )
    clipped = f"greatest(least(gain / {TYPICAL_RESIDUAL}, {MAX_SCALED_RESIDUAL}), -{MAX_SCALED_RESIDUAL})"
    return residuals.selectExpr(
        "map_id",
        "account_id",
        f"if(abs(gain) > {MAX_PLAUSIBLE_DEVIATION}, 0, {clipped}) AS edge",
    )


def fit_style_vectors(
    times: DataFrame,
    dimensions: int = 6,
    iterations: int = 6,
    codes: IdCodes | None = None,
) -> DataFrame:
    """Return each map's `players` count and unit-length `style` vector, which is zero if all its residuals are zero.

    Pass `codes` if `times` is already encoded.
    """
    factor_cols = [f"axis_{index}" for index in range(dimensions)]
    codes = codes or IdCodes.covering(times)
    residuals = checkpoint(compute_time_residuals(checkpoint(codes.encode(times))))
    map_factors = codes.decode(
        residuals.groupBy("map_id").agg(count("*").alias("size")), "map_id"
    )
    map_factors = codes.encode(
        map_factors.withColumns(
            {name: expr(f"hash(map_id, '{name}') / pow(2, 31)") for name in factor_cols}
        )
    )
    with (
        ridge_over_edges(
            residuals, "account_id", "map_id", factor_cols, "edge", RIDGE_PENALTY
        ) as fit_account_factors,
        ridge_over_edges(
            residuals, "map_id", "account_id", factor_cols, "edge", RIDGE_PENALTY
        ) as fit_map_factors,
    ):
        for _ in range(iterations):
            map_factors = fit_map_factors(fit_account_factors(map_factors))
    norm = sqrt(expr(" + ".join(f"{name} * {name}" for name in factor_cols)))
    normalized = ", ".join(
        f"coalesce(try_divide({name}, length), 0)" for name in factor_cols
    )
    styles = map_factors.withColumn("length", norm).selectExpr(
        "map_id", "size AS players", f"array({normalized}) AS style"
    )
    return codes.decode(styles, "map_id")


def find_similar_maps(styles: DataFrame, map_id: str, limit: int = 10) -> DataFrame:
    """Return the `limit` maps whose style vectors have the highest cosine `similarity` to that of the given map."""
    query_row = styles.where(col("map_id") == map_id).first()
    if query_row is None:
        raise KeyError(f"Map {map_id} has no style vector.")
    similarity = sum(
        col("style")[index] * weight for index, weight in enumerate(query_row.style)
    )
    candidates = styles.where(col("map_id") != map_id).select(
        "map_id", "players", similarity.alias("similarity")
    )
    return candidates.orderBy(desc("similarity"), "map_id").limit(limit)


def map_style_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a style embedding per map. Maps on which the same players overperform get similar vectors."""
    league = League(spark, data_dir)
    return fit_style_vectors(
        league.coded_times(league.record_codes), codes=league.record_codes
    )
