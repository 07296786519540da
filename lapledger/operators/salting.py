"""Pre-partition a large table for repeated joins on the same key, salting hot keys to reduce skew."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
)

from lapledger.session import get_static_partition_count

MIN_HOT_KEY_ROWS = 200_000
# Salted keys are hash-partitioned, so using several salts per partition's worth of rows evens out the load.
SALTS_PER_PARTITION = 4
ROWS_PER_PARTITION = 4_000_000


def choose_partition_count(rows: DataFrame) -> int:
    """Return the partition count for an iterative job: one per core or per `ROWS_PER_PARTITION` rows, if that is more.

    In every iteration each partition sends or receives one row per key, so many small partitions increase the
    shuffle volume. The result is capped at `get_static_partition_count`.
    """
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_PARTITION),
    )
    return min(target_partitions, get_static_partition_count(spark))


def find_hot_keys(
    rows: DataFrame, key: str, partitions: int, min_rows: int = MIN_HOT_KEY_ROWS
) -> dict:
    """Return the number of salts for each key whose row count exceeds both the average partition size and `min_rows`.

    Fewer than `partitions` keys can be that large, which bounds the data collected to the driver.
    """
    row_count = rows.count()
    threshold = max(row_count // partitions, min_rows)
    if row_count <= threshold:
        return {}
    hot_keys_df = rows.groupBy(key).count().where(f"count > {threshold}")
    return dict(
        hot_keys_df.selectExpr(
            key, f"int(ceil({SALTS_PER_PARTITION} * count / {threshold}))"
        ).collect()
    )


@contextmanager
def prepartitioned(
    rows: DataFrame, key: str, salt_by: str, min_rows: int = MIN_HOT_KEY_ROWS
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to a table with one row per `key`, shuffling only that table.

    `rows` is partitioned, sorted and cached until the context exits. It should be a checkpoint or a stored table,
    so that lost cache partitions are cheap to recompute. Hot keys are salted with the hash of `salt_by`, and the
    matching row on the other side is replicated for each salt.
    """
    num_partitions = choose_partition_count(rows)
    hot_keys = find_hot_keys(rows, key, num_partitions, min_rows)
    join_keys = [key]
    if hot_keys:
        salt_count_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        salt_count = coalesce(try_element_at(salt_count_by_key, col(key)), lit(1))
        rows = rows.withColumn("_salt", pmod(F.hash(salt_by), salt_count))
        join_keys.append("_salt")
    partitioned_df = (
        rows.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(right_df: DataFrame) -> DataFrame:
        if hot_keys:
            right_df = right_df.withColumn(
                "_salt", explode(sequence(lit(0), salt_count - 1))
            )
        return partitioned_df.join(
            right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        ).drop("_salt")

    try:
        yield join
    finally:
        partitioned_df.unpersist()
