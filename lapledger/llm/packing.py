"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct, when

from lapledger.llm.arrays import lengths_to_offsets
from lapledger.llm.columns import unique_column_name
from lapledger.llm.packing_plan import PackingPattern, plan_packing
from lapledger.llm.tokens import TOKEN_ID_DTYPE
from lapledger.operators.ordering import with_global_row_number
from lapledger.storage.folders import materialize

SEQUENCE_CAPACITY = 4096


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    ids: str = "ids",
    key: str = "doc_id",
) -> DataFrame:
    """Split binary token ids into full pieces plus a remainder, returning `doc_id`, `piece`, `start`, `length`, `ids`.

    Documents that fit within `capacity` are not split. Null or empty ids produce no pieces. Other columns are dropped.
    """
    non_empty_df = documents.select(
        col(key).alias("doc_id"), col(ids).alias("ids")
    ).where("length(ids) > 0")
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    pieces_expr = f"transform(sequence(1, length(ids), {piece_bytes}), first -> substring(ids, first, {piece_bytes}))"
    return non_empty_df.selectExpr(
        "doc_id", f"posexplode({pieces_expr}) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, packing pieces contiguously into few sequences.

    Only the `length` histogram is collected to the driver, where it is used to plan how many sequences take each
    combination of lengths. A single distributed sort by length then assigns row numbers, which map to slots in the
    plan. Packing is therefore global, and a heavily skewed length (say, a third of all pieces) spans many tasks.

    Pieces of equal length are ordered by `doc_id` (nulls first) and `piece`. Duplicate rows each get a slot. A length
    that is null or outside 1 to `capacity` raises an error. Other columns are preserved, existing columns with the
    output names are overwritten, and an empty input produces an empty result.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    slots = _build_slot_table(
        plan_packing(dict(materialized_df.groupBy(length).count().collect()), capacity)
    )
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(slots)

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        row_numbers = row_numbers.to_numpy()
        slot_idx = np.searchsorted(broadcast_slots.value[0], row_numbers, "right") - 1
        first_row_number, length, copies, first_sequence, first_offset = (
            broadcast_slots.value[:, slot_idx]
        )
        sequence_idx, copy_idx = np.divmod(row_numbers - first_row_number, copies)
        columns = [first_sequence + sequence_idx, first_offset + copy_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    temp_col = unique_column_name(materialized_df, "line")
    numbered_df = with_global_row_number(
        materialized_df, ["length", "doc_id", "piece"], temp_col
    )
    assigned_df = numbered_df.withColumn(
        temp_col, arrow_udf(assign_slots, "sequence_id long, offset long")(temp_col)
    )
    return assigned_df.select("*", f"{temp_col}.*").drop(temp_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `offsets` and `doc_ids` of its pieces for attention masks.

    The size of each collected group is bounded by the sequence capacity.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    concat_expr = (
        "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece)) AS ids"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        concat_expr,
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )


def _build_slot_table(patterns: list[PackingPattern]) -> np.ndarray:
    """Return one column per pattern run, sorted by length: first row number, length, copies, first sequence, offset."""
    slots, num_sequences = [], 0
    for _, repeats, runs in patterns:
        offset = 0
        for length, copies in runs:
            slots.append((length, copies, num_sequences, offset, repeats))
            offset += length * copies
        num_sequences += repeats
    length, copies, first_sequence, first_offset, repeats = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    return np.stack(
        [
            lengths_to_offsets(copies * repeats)[:-1] + 1,
            length,
            copies,
            first_sequence,
            first_offset,
        ]
    )
