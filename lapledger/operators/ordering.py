"""Order-dependent operations that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from lapledger.operators.joins import skew_join
from lapledger.storage.folders import checkpoint

SortOrder = Sequence[Column | str]


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most `k` rows per group.
    """
    numbered = rows.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.where(f"{position_col} <= {k}").withColumn(
        position_col, F.expr(f"bigint({position_col})")
    )


class Running(NamedTuple):
    """A running aggregate whose partial results can be re-aggregated, so it can carry over between slices."""

    value: Column
    aggregate: Callable[[str], Column]
    if_none: int | None = None

    @classmethod
    def sum(cls, expr: str) -> "Running":
        """Return the sum of `expr` over the preceding rows, or 0 if there are none."""
        return cls(F.expr(expr), F.sum, 0)

    @classmethod
    def min(cls, expr: str) -> "Running":
        """Return the minimum of `expr` over the preceding rows, or null if there are none."""
        return cls(F.expr(expr), F.min)

    @classmethod
    def max(cls, expr: str) -> "Running":
        """Return the maximum of `expr` over the preceding rows, or null if there are none."""
        return cls(F.expr(expr), F.max)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_by: Column | None = None,
    **columns: Running,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Groups are split into contiguous slices. Each slice is scanned independently, prefixed with a carry row that holds
    the aggregates of all earlier slices, so the group-wide window sees only one row per slice. `slice_by` must be
    non-decreasing in `order`. If it is omitted, Spark's range partitioner picks evenly sized slices from the data.
    """
    if slice_by is None:
        sliced = checkpoint(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
    else:
        sliced = rows.withColumn("_slice", slice_by)
    sliced = sliced.withColumns(
        {name: running.value for name, running in columns.items()}
        | {"_is_row": lit(True)}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: running.aggregate(name).over(preceding)
            for name, running in columns.items()
        }

    carry_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(running.aggregate(name).alias(name) for name, running in columns.items())
        )
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice"))
            | {"_is_row": lit(False)}
        )
        .dropna("all", subset=list(columns))
    )
    scanned = sliced.unionByName(carry_rows, allowMissingColumns=True).withColumns(
        aggregate_preceding(
            Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
        )
    )
    filled_cols = {
        name: coalesce(name, lit(running.if_none)) for name, running in columns.items()
    }
    return scanned.where("_is_row").withColumns(filled_cols).drop("_slice", "_is_row")


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using one distributed sort.

    Each range partition numbers its own rows, which are then offset by the sizes of the preceding partitions. The
    checkpoint fixes the partition boundaries, which are sampled and could otherwise change when a lost task is
    recomputed. The result stays sorted within and across partitions.
    """
    sorted_df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Only one row per shuffle partition is collected to the driver, regardless of the input size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, row_count, max_serial in partition_stats:
        total_rows += row_count
        offsets[partition_id] = total_rows - max_serial
    # Pass the offsets as JSON so that thousands of them become a single literal in the query plan.
    return sorted_df.selectExpr(
        *rows.columns,
        f"_serial + from_json('{offsets}', 'array<bigint>')[_range] AS {output_col}",
    )


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, and the `group_size`."""
    numbered = with_global_row_number(rows, [*keys, *order], "_line")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_line").alias("_first_line"), count("*").alias("group_size")
    )
    return skew_join(numbered, group_stats, keys).selectExpr(
        *rows.columns, f"_line - _first_line AS {output_col}", "group_size"
    )


def filter_new_minimums(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value_col: str
) -> DataFrame:
    """Keep the rows that set a new running minimum in their group, adding the prior minimum as `previous_low`."""
    scanned = with_preceding_aggregates(
        rows, keys, order, previous_low=Running.min(value_col)
    )
    return scanned.where(f"previous_low IS NULL OR {value_col} < previous_low")


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the latest change with the same key at or before each event, or null if there is none.

    A change with a null timestamp applies from the beginning. Events and changes are scanned together in time order,
    so the cost scales with the sum of their sizes rather than the product, as it would in a range join.
    """
    timeline = events.unionByName(
        changes.select(*keys, time_col, struct(time_col, value_col).alias("_change")),
        allowMissingColumns=True,
    ).withColumn("_is_event", isnull("_change"))
    # The hash tiebreaker lets many events with the same timestamp be spread across slices.
    order = [time_col, "_is_event", F.hash(*events.columns)]
    scanned = with_preceding_aggregates(
        timeline, keys, order, _latest=Running.max("_change")
    )
    return scanned.where("_is_event").select(*events.columns, f"_latest.{value_col}")
