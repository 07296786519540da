"""Tests for sequence packing invariants and efficiency against a best-fit decreasing baseline."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from lapledger.llm.packing_plan import PieceInventory, plan_packing
from lapledger.llm.tokens import unpack_ids
from tests.compare import rows
from tests.llm.corpora import packed, with_conflicting_columns


def count_bins_best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((capacity if gap is None else gap) - length)
    return len(gaps)


def count_packed_sequences(lengths, capacity):
    return sum(pattern.repeats for pattern in plan_packing(Counter(lengths), capacity))


@settings(max_examples=100)
@given(
    st.lists(st.integers(1, 20), max_size=14), st.lists(st.integers(1, 20), max_size=5)
)
def test_inventory_finds_every_available_complement(lengths, gaps):
    inventory, remaining = PieceInventory(Counter(lengths), 20), Counter(lengths)
    for gap in gaps:
        sizes = [
            size
            for size in (1, 2, 3)
            if gap in map(sum, combinations(remaining.elements(), size))
        ]
        complement = inventory.take_complement(gap)
        assert (
            len(complement) == min(sizes, default=0)
            and sum(complement) == gap * bool(sizes)
            and Counter(complement) <= remaining
        )
        remaining -= Counter(complement)


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.just(10**12)))
def test_plan_places_each_piece_exactly_once(histogram):
    placed_counts = Counter()
    for gap, repeats, runs in plan_packing(histogram, 30):
        assert (
            0 <= gap == 30 - sum(length * count for length, count in runs)
            and repeats > 0
        )
        for length, count in runs:
            placed_counts[length] += count * repeats
    assert placed_counts == histogram


def test_exact_complements_outperform_best_fit_decreasing():
    assert (
        count_packed_sequences([5, 4, 4, 3, 2, 2] * 20, 10),
        count_bins_best_fit_decreasing([5, 4, 4, 3, 2, 2] * 20, 10),
    ) == (40, 41)
    rng = random.Random(1)
    for min_length, max_length in ((1, 512), (100, 280), (30, 90)):
        lengths = [rng.randint(min_length, max_length) for _ in range(1500)]
        assert count_packed_sequences(lengths, 512) <= count_bins_best_fit_decreasing(
            lengths, 512
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_each_token_once_and_splits_only_long_documents(spark):
    rng = random.Random(2)
    sizes = [16, 17, 32, 100, *[5] * 60, *(rng.randint(1, 15) for _ in range(120))]
    corpus = [
        (doc_id, [1000 * doc_id + pos for pos in range(size)])
        for doc_id, size in enumerate(sizes)
    ]
    corpus += [corpus[5], (None, [7]), (-1, []), (-2, None)]
    tokens_df = spark.createDataFrame(
        [(doc_id, packed(ids)) for doc_id, ids in corpus], "doc_id long, ids binary"
    )
    pieces_df = split_into_pieces(with_conflicting_columns(tokens_df, "start"), 16)
    assert rows(pieces_df.where("doc_id IN (0, 1, 2)").drop("ids")) == [
        (0, 0, 0, 16),
        *[(1, 0, 0, 16), (1, 1, 16, 1)],
        *[(2, 0, 0, 16), (2, 1, 16, 16)],
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "line", "offset").drop("a.b"), 16
    )
    sequences = dict(
        rows(assemble_sequences(packed_df), "sequence_id", unpack_ids("ids"))
    )
    expected_tokens = [token for _, ids in corpus for token in ids or ()]
    assert Counter(token for ids in sequences.values() for token in ids) == Counter(
        expected_tokens
    )
    assert max(map(len, sequences.values())) == 16
    assert len(sequences) <= count_bins_best_fit_decreasing(
        [length for (length,) in rows(pieces_df, "length")], 16
    )
    for sequence_id, offset, ids, passthrough in rows(
        packed_df, "sequence_id", "offset", unpack_ids("ids"), "line"
    ):
        assert (
            sequences[sequence_id][offset : offset + len(ids)] == ids
            and passthrough == "mine"
        )
    assert rows(pack_pieces(pieces_df.repartition(5), 16)) == rows(
        packed_df, *pieces_df.columns, "sequence_id", "offset"
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 17)], "doc_id long, piece int, length long"
    )
    assert pack_pieces(pieces_df.limit(0), 16).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(pieces_df, 16)
