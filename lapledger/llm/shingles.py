"""Convert each distinct text to a set of word shingles, sorted by ascending corpus frequency.

Shingles are represented by 64-bit hashes. Counting them row by row would shuffle many times the corpus size, so the
texts are hash-partitioned into chunks, each chunk emits its partial counts as packed arrays, and only totals above 1
are shuffled back. A passage shared by a third of all texts therefore costs one entry per chunk.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, pmod, sha2, substring, unhex

from lapledger.llm.arrays import (
    Lists,
    extend_hashes,
    factorize,
    lengths_to_offsets,
    split_words,
    to_list,
)
from lapledger.llm.columns import configure_workers, iter_text_slices
from lapledger.llm.prefixes import choose_match_count
from lapledger.session import get_static_partition_count

CHUNK_BYTES = 8 << 20
SHINGLE_SETS_SCHEMA = (
    "node long, digest binary, size long, matches int, shared array<long>"
)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    return unhex(substring(sha2(text, 256), 1, 32))


def compute_shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the distinct shingles of each ASCII-lowercased text. A text under `width` words yields one shingle."""
    shingle_sets = []
    for text_slice in iter_text_slices(texts):
        word_hashes = split_words(Lists.of_bytes(pc.ascii_lower(text_slice))).hashes()
        shingles = word_hashes.values
        for offset in range(1, width):
            extended = extend_hashes(shingles, np.roll(word_hashes.values, -offset))
            shingles = np.where(
                word_hashes.begins_window(offset + 1), extended, shingles
            )
        for text_shingles in word_hashes.holding(shingles).each():
            sorted_shingles = np.sort(
                text_shingles[: max(len(text_shingles) - width + 1, 1)]
            )
            shingle_sets.append(
                np.delete(
                    sorted_shingles,
                    np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1]),
                )
            )
    return Lists.of(shingle_sets, np.uint64)


def build_ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold_pct: int, chunk_bytes: int
) -> DataFrame:
    """Build one row per distinct `digest` from rows of `node`, `digest` and `text`, identified by its minimum node.

    Each row has the fields of an `OrderedShingleSet`. A text that shares less than `threshold_pct` percent of its
    shingles cannot be a near-duplicate, so it gets an empty shingle list and 0 `matches`. Shingles are counted by a
    truncated hash, so frequencies may be overestimated but are never underestimated.
    """
    spark = texts.sparkSession
    configure_workers(spark)
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes), get_static_partition_count(spark)
    )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, width, num_chunks)

    def sort_shingles(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        return _sort_chunk_shingles(chunk, counts, width, num_chunks, threshold_pct)

    chunked = texts.mapInArrow(_deduplicate_within_partition, texts.schema).withColumn(
        "chunk", pmod(F.hash("digest"), num_chunks)
    )
    # Both passes over the chunks reuse this shuffle.
    deduplicated = (
        chunked.repartition("chunk")
        .groupBy("chunk", "digest")
        .agg(F.min("node"), first("text"))
    )
    count_pass, sort_pass = (
        deduplicated.toDF("chunk", "digest", "node", "text").groupBy("chunk")
        for _ in range(2)
    )
    partial_counts = count_pass.applyInArrow(
        count_shingles, "bucket long, chunk int, keys binary, counts binary"
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, "chunk int, keys binary, counts binary"
    )
    return sort_pass.cogroup(global_counts.groupBy("chunk")).applyInArrow(
        sort_shingles, SHINGLE_SETS_SCHEMA
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop texts that this task has already emitted with a lower node. Spark's deduplication would add a shuffle."""
    min_nodes: dict[bytes, float] = {}
    for batch in batches:
        rows_to_keep = {}
        for row_index, (digest, node) in enumerate(
            zip(to_list(batch["digest"]), batch["node"].to_pylist())
        ):
            node = math.inf if node is None else node
            if digest not in min_nodes or node < min_nodes[digest]:
                min_nodes[digest], rows_to_keep[digest] = node, row_index
        yield batch.take(pa.array(rows_to_keep.values(), pa.int64()))


def _make_count_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build a 64-bit key per shingle: its bucket in the high 32 bits and its truncated hash in the low 32 bits."""
    return ((shingles >> 32) % num_buckets) << 32 | shingles & 0xFFFFFFFF


def _unpack(column: pa.ChunkedArray, dtype: type) -> Lists:
    data, offsets = Lists.of_bytes(column.combine_chunks())
    return Lists(data.view(dtype), offsets // np.dtype(dtype).itemsize)


def _pack(lists: Lists, dtype: type) -> pa.Array:
    return lists.holding(lists.values.astype(dtype)).to_binary().cast(pa.binary())


def _count_chunk_shingles(chunk: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles = compute_shingle_sets(chunk["text"].combine_chunks(), width).values
    keys, counts = np.unique(
        _make_count_keys(shingles, num_buckets), return_counts=True
    )
    bucket_ids, bucket_sizes = np.unique(keys >> 32, return_counts=True)
    keys = Lists(keys, lengths_to_offsets(bucket_sizes))
    routing_columns = {
        "bucket": bucket_ids.astype(np.int64),
        "chunk": pa.repeat(chunk["chunk"][0], len(bucket_ids)),
    }
    return pa.table(
        {
            **routing_columns,
            "keys": _pack(keys, np.uint32),
            "counts": _pack(keys.holding(counts), np.uint32),
        }
    )


def _sum_bucket_counts(sent: pa.Table) -> pa.Table:
    keys = _unpack(sent["keys"], np.uint32)
    key_codes, _ = factorize(keys.values)
    totals = np.bincount(key_codes, _unpack(sent["counts"], np.uint32).values).clip(
        max=0xFFFFFFFF
    )[key_codes]
    shared = keys.where(totals > 1)
    totals = keys.holding(totals).where(totals > 1)
    shared = shared.holding(
        shared.values.astype(np.uint64) | sent["bucket"][0].as_py() << 32
    )
    result = pa.table(
        {
            "chunk": sent["chunk"],
            "keys": _pack(shared, np.uint64),
            "counts": _pack(totals, np.uint32),
        }
    )
    return result.filter(shared.lengths > 0)


def _sort_chunk_shingles(
    chunk: pa.Table,
    global_counts: pa.Table,
    width: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    shingle_sets = compute_shingle_sets(chunk["text"].combine_chunks(), width)
    shared_keys = pa.array(_unpack(global_counts["keys"], np.uint64).values)
    key_indices = (
        pc.index_in(_make_count_keys(shingle_sets.values, num_buckets), shared_keys)
        .fill_null(-1)
        .to_numpy()
    )
    is_candidate = (
        100 * shingle_sets.where(key_indices >= 0).lengths
        >= threshold_pct * shingle_sets.lengths
    )
    keep_mask = (key_indices >= 0) & np.repeat(is_candidate, shingle_sets.lengths)
    shared = shingle_sets.where(keep_mask)
    frequencies = _unpack(global_counts["counts"], np.uint32).values[
        key_indices[keep_mask]
    ]
    sort_order = np.lexsort((frequencies, shared.owners))
    match_counts = [
        (
            choose_match_count(text_frequencies, size, threshold_pct)
            if len(text_frequencies)
            else 0
        )
        for text_frequencies, size in zip(
            shared.holding(frequencies[sort_order]).each(),
            shingle_sets.lengths.tolist(),
        )
    ]
    return pa.table(
        {
            "node": chunk["node"],
            "digest": chunk["digest"],
            "size": shingle_sets.lengths,
            "shared": shared.holding(
                shared.values[sort_order].view(np.int64)
            ).to_arrow(),
            "matches": pa.array(match_counts, pa.int32()),
        }
    )
