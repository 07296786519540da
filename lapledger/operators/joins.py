"""Joins for skewed keys, and cross joins for densifying sparse results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapledger.session import get_static_partition_count, is_skew_join_enabled

NUM_SALTS = 16
MAX_BROADCAST_ROWS = 500_000
MAX_INLINE_LABELS = 1000


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, whose join keys may be heavily skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle and nothing downstream relies on its partitioning. A plain join to a per-key aggregate, or next to
    another join on the same key, reuses that shuffle and leaves the hot key in one task. An extra join key gives
    this join its own shuffles, so it can always be split. For streaming input, or with AQE skew handling disabled,
    the extra key is a salt instead, and the lookup is replicated for each salt value. Either way Spark still
    broadcasts a side that it knows to be small.

    The join is null-safe. The result keeps the key columns of `facts`. `how` must be inner or a left join type.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_skew_join_enabled(facts.sparkSession) and not facts.isStreaming:
        extra_key = lookup_extra_key = f"hash(`{'`, `'.join(keys)}`)"
    else:
        extra_key = f"pmod(hash(*), {NUM_SALTS})"
        lookup_extra_key = f"explode(sequence(0, {NUM_SALTS - 1}))"
    lookup_cols = (
        f"`{name}` AS `_lookup_{name}`" if name in keys else f"`{name}`"
        for name in lookup.columns
    )
    join_condition = " AND ".join(
        ["_route = _lookup_route", *(f"`{key}` <=> `_lookup_{key}`" for key in keys)]
    )
    joined = facts.selectExpr("*", f"{extra_key} AS _route").join(
        lookup.selectExpr(*lookup_cols, f"{lookup_extra_key} AS _lookup_route"),
        expr(join_condition),
        how,
    )
    return joined.drop("_route", "_lookup_route", *(f"_lookup_{key}" for key in keys))


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `lookup` has at most `max_rows` rows. It should be narrow and cheap to count."""
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    num_words: int = MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup` and rows whose key definitely is not.

    The keys of `lookup` are broadcast as a Bloom filter of at most `num_words` 64-bit words. The false positive rate
    grows with the number of keys, so the first DataFrame still needs an exact join. Key matching is null-safe.
    """
    dtypes = dict(df.dtypes)
    keys = ", ".join(f"cast(`{key}` AS {dtypes[key]})" for key in on)
    word_index = expr(f"pmod(xxhash64({keys}), {num_words}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({keys}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = lookup.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS _bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0)) = 0")
    return joined.where(may_match).select(df.columns), joined.where(~may_match).select(
        df.columns
    )


def join_static(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a stream to a narrow static table, using a broadcast up to `max_broadcast_rows` and a salted join above."""
    if lookup.count() <= max_broadcast_rows:
        return stream.join(broadcast(lookup), key)
    return skew_join(stream, lookup.dropna(subset=key), key)


def cross_join_labels(
    df: DataFrame, labels: DataFrame, max_inline: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Cross join `df` with the distinct values of the single column of `labels`, such as teams or levels.

    This densifies reports that need a row even where there was no activity, so the output is only as large as the
    report. Up to `max_inline` labels are exploded from a literal array without a shuffle. Beyond that, `df` is hash
    bucketed and the labels are replicated to every bucket.
    """
    (label_field,) = labels.schema
    labels = labels.distinct()
    values = [row[0] for row in labels.limit(max_inline + 1).collect()]
    if len(values) <= max_inline:
        return df.withColumn(
            label_field.name,
            explode(lit(values).cast(f"array<{label_field.dataType.simpleString()}>")),
        )
    num_buckets = get_static_partition_count(df.sparkSession)
    bucketed = df.withColumn("_tile", pmod(xxhash64(*df.columns), lit(num_buckets)))
    replicated_labels = labels.withColumn(
        "_tile", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        bucketed.repartition(num_buckets, "_tile")
        .join(replicated_labels.hint("merge"), "_tile")
        .drop("_tile")
    )
