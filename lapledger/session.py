"""SparkSession helpers and default settings tuned for these jobs. Every job also runs on a user-supplied session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **SKEW_SETTINGS,
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs plan the same stages many times; these settings reduce that overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit; `settings` override the defaults above."""
    builder = SparkSession.builder.appName("lapledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) will split skewed join partitions."""
    return all(spark.conf.get(setting).lower() == "true" for setting in SKEW_SETTINGS)


def get_static_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot adjust it, such as for streaming state and cached data.

    An explicit setting takes precedence. Otherwise, use the core count in local mode, and the larger of the core
    count and Spark's default on a cluster.
    """
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is not None:
        return configured
    return cores if is_local(spark) else max(configured, cores)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not explicitly set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
