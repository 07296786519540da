"""Validate raw records, deduplicate drives and compute personal bests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    when,
    xxhash64,
)

from lapledger.functions.evaluation import evaluate_once
from lapledger.functions.instants import parse_iso_timestamp

PERSONAL_BEST_KEY = ["map_id", "account_id"]
DRIVE_KEY = ["map_id", "account_id", "driven_at", "record_time"]

# Conditions a raw record must satisfy, in evaluation order, keyed by rejection reason.
# A final check requires `driven_at` to parse as a timestamp.
VALIDATION_RULES = {
    "missing_id": "map_id IS NOT NULL AND account_id IS NOT NULL",
    "bad_time": "record_score.time_ms IS NOT NULL AND record_score.time_ms >= 1",
    "missing_medal": "medal IS NOT NULL",
}
VALID = "valid"

TYPED_COLUMNS = [
    "map_id",
    "account_id",
    "instant AS driven_at",
    "record_score.time_ms AS record_time",
    "medal AS record_medal",
]


def _with_parsed_timestamp(raw_records: DataFrame) -> DataFrame:
    return raw_records.withColumn(
        "instant", evaluate_once(parse_iso_timestamp(col("driven_at")))
    )


def validate_records(raw_records: DataFrame) -> DataFrame:
    """Add the parsed timestamp as `instant`, and the first failed validation rule (or 'valid') as `verdict`."""
    rules = {**VALIDATION_RULES, "bad_timestamp": "instant IS NOT NULL"}
    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'" for reason, condition in rules.items()
    )
    return _with_parsed_timestamp(raw_records).withColumn(
        "verdict", expr(f"CASE {when_clauses} ELSE '{VALID}' END")
    )


def valid_records(raw_records: DataFrame) -> DataFrame:
    """Return the valid records, flattened and typed. The `VALIDATION_RULES` predicates are pushed down to the scan."""
    candidates = _with_parsed_timestamp(
        raw_records.where(" AND ".join(VALIDATION_RULES.values()))
    )
    return candidates.where("instant IS NOT NULL").selectExpr(
        *TYPED_COLUMNS, "fetched_at"
    )


def deduplicate_drives(records: DataFrame) -> DataFrame:
    """Deduplicate on `DRIVE_KEY`, returning the highest medal, the first and last fetch times and the fetch count."""
    return records.groupBy(DRIVE_KEY).agg(
        F.max("record_medal").alias("record_medal"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        count("*").alias("copies"),
    )


def record_sort_key() -> Column:
    """Return a sort key that puts the best record first: fastest time, then earliest timestamp, then highest medal."""
    return expr("struct(record_time, driven_at, ~record_medal AS inverted_medal)")


def get_best_records(records: DataFrame, **also: Column) -> DataFrame:
    """Return the best record per map and account. `also` adds named aggregates over the same groups.

    Spark uses a sort-based aggregate for the minimum of a struct, which is fast only when keys differ in their first
    eight bytes. All rows of a map share that prefix, so a hash of both ids leads the grouping key, unless the ids are
    already integer-encoded.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    hash_prefix = (
        [xxhash64(*PERSONAL_BEST_KEY).alias("pair_hash")]
        if dict(records.dtypes)["account_id"] == "string"
        else []
    )
    return (
        records.groupBy(*hash_prefix, *reversed(PERSONAL_BEST_KEY))
        .agg(F.min(record_sort_key()).alias("best"), *extra_aggs)
        .selectExpr(
            *PERSONAL_BEST_KEY,
            "best.record_time",
            "best.driven_at",
            "~best.inverted_medal AS record_medal",
            *also,
        )
    )


def get_bests_across_runs(records: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return one row per record that is a personal best in any run, with the `first_run` and `last_run` in which it is.

    Runs are zero-indexed. Each of the ascending `cutoffs` defines a run over the records fetched before it, and a
    final run covers all records.
    """
    cutoff_aggs = {
        f"run{run}": F.min(when(col("fetched_at") < cutoff, record_sort_key()))
        for run, cutoff in enumerate(cutoffs)
    }
    bests_by_run = get_best_records(records, **cutoff_aggs).select(
        *PERSONAL_BEST_KEY, array(*cutoff_aggs, record_sort_key()).alias("bests")
    )
    return bests_by_run.withColumn(
        "best", explode(array_distinct(array_compact("bests")))
    ).selectExpr(
        *PERSONAL_BEST_KEY,
        "best.record_time",
        "best.driven_at",
        "~best.inverted_medal AS record_medal",
        "int(array_position(bests, best) - 1) AS first_run",
        "int(size(bests) - array_position(reverse(bests), best)) AS last_run",
    )


def get_best_times(records: DataFrame, **also: Column) -> DataFrame:
    """Return only the best time per map and account. Uses a hash aggregate, whereas `get_best_records` must sort."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    return records.groupBy(PERSONAL_BEST_KEY).agg(
        F.min("record_time").alias("record_time"), *extra_aggs
    )
