"""Per-group ridge regression for fitting many small models in parallel."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, pmod, when

from lapledger.operators.salting import (
    MIN_HOT_KEY_ROWS,
    find_hot_keys,
    choose_partition_count,
)
from lapledger.storage.folders import checkpoint, materialize


def fit_ridge_per_group(
    df: DataFrame,
    key: str | Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group and return its `size` and one coefficient column named after each feature.

    Intended for a small number of features. Only the sums that form the normal equations are shuffled. The system
    is solved in column expressions by Gaussian elimination, which needs no pivoting because a positive `penalty`
    makes it positive definite.
    """
    keys = [key] if isinstance(key, str) else list(key)
    num_features = len(features)
    terms = [*features, target]
    upper_indices = [
        (row, column)
        for row in range(num_features)
        for column in range(row, num_features + 1)
    ]
    sum_exprs = (
        f"sum({terms[i]} * {terms[j]}) + {penalty if i == j else 0}D AS m_{i}_{j}"
        for i, j in upper_indices
    )
    equations_df = df.groupBy(keys).agg(count("*").alias("size"), *map(expr, sum_exprs))
    for pivot in range(num_features - 1):
        elimination_exprs = (
            (
                f"m_{i}_{j} - m_{pivot}_{i} * m_{pivot}_{j} / m_{pivot}_{pivot} AS m_{i}_{j}"
                if i > pivot
                else f"m_{i}_{j}"
            )
            for i, j in upper_indices
        )
        equations_df = equations_df.selectExpr(*keys, "size", *elimination_exprs)
    for pivot in reversed(range(num_features)):
        solved_terms = "".join(
            f" - m_{pivot}_{j} * {features[j]}" for j in range(pivot + 1, num_features)
        )
        equations_df = equations_df.selectExpr(
            "*",
            f"(m_{pivot}_{num_features}{solved_terms}) / m_{pivot}_{pivot} AS {features[pivot]}",
        )
    return equations_df.select(*keys, "size", *features)


@contextmanager
def ridge_over_edges(
    edges: DataFrame,
    key: str,
    other: str,
    features: Sequence[str],
    target: str,
    penalty: float,
    min_rows: int = MIN_HOT_KEY_ROWS,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that takes the features of each `other` and runs `fit_ridge_per_group` on each `key`'s edges.

    The edges are partitioned into blocks by `key` and cached. Features are sent once to each block that needs them
    and aggregated locally, which avoids shuffling the much wider normal equations. Only hot keys are spread across
    all blocks and have their partial sums merged. `edges` should be a checkpoint or a stored table, with no nulls
    in `key` or `other`.
    """
    num_blocks = choose_partition_count(edges)
    hot_keys = list(find_hot_keys(edges, key, num_blocks, min_rows))
    is_hot_key = col(key).isin(hot_keys)
    blocked_df = edges.withColumn(
        "_block",
        pmod(when(is_hot_key, F.hash(other)).otherwise(F.hash(key)), num_blocks),
    )
    partitioned_df = (
        blocked_df.repartitionById(num_blocks, "_block")
        .sortWithinPartitions(other, "_block")
        .persist()
    )

    def solve(features_df: DataFrame) -> DataFrame:
        routed_df = routing_df.join(features_df, other).select(
            other, *features, explode("_blocks").alias("_block")
        )
        joined_df = partitioned_df.join(
            routed_df.repartitionById(num_blocks, "_block").hint("merge"),
            [other, "_block"],
        )
        fitted_df = fit_ridge_per_group(
            joined_df.where(~is_hot_key), [key, "_block"], features, target, penalty
        ).drop("_block")
        if hot_keys:
            fitted_df = fitted_df.unionByName(
                fit_ridge_per_group(
                    joined_df.where(is_hot_key), key, features, target, penalty
                )
            )
        return checkpoint(fitted_df)

    try:
        routing_df = materialize(
            partitioned_df.groupBy(other).agg(collect_set("_block").alias("_blocks"))
        )
        yield solve
    finally:
        partitioned_df.unpersist()
