"""Exact ranks and quantiles of integer columns, computed from value counts instead of sorted rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import Running, with_preceding_aggregates

VALUES_PER_SLICE = 1 << 16
MEDIAN = Fraction(1, 2)


def histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its `frequency` and the number of the group's rows `below` it.

    Equal values are partially aggregated before the first shuffle, and each slice holds a bounded number of
    distinct values.
    """
    counts = rows.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    slice_by = expr(f"{value_col} div {VALUES_PER_SLICE}")
    return with_preceding_aggregates(
        counts, keys, [value_col], slice_by, below=Running.sum("frequency")
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank within its group. Ties share a rank and leave a gap; null values get a null rank."""
    keyed = rows.withColumn(
        "_ranked", -col(value_col) if descending else col(value_col)
    )
    ranks = histogram(keyed.dropna(subset="_ranked"), keys, "_ranked")
    ranks = ranks.selectExpr(*keys, "_ranked", f"below + 1 AS {output_col}")
    return skew_join(keyed, ranks, [*keys, "_ranked"], "left").drop("_ranked")


def quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **probabilities: Fraction
) -> DataFrame:
    """Return each group's `size` and, for each named probability p, the value at position ceil(p * size)."""
    counts = histogram(rows, keys, value_col)
    sizes = rows.groupBy(*keys).agg(count(value_col).alias("size"))
    conditions = {}
    for name, probability in probabilities.items():
        position = f"(size * {probability.numerator} + {probability.denominator - 1}) div {probability.denominator}"
        conditions[name] = f"{position} BETWEEN below + 1 AND below + frequency"
    return (
        skew_join(counts, sizes, keys)
        .where(" OR ".join(conditions.values()))
        .groupBy(*keys, "size")
        .agg(
            *(
                expr(f"min({value_col}) FILTER (WHERE {condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
