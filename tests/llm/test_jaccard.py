"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from lapledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from lapledger.llm.prefixes import (
    OrderedShingleSet,
    PrefixIndex,
    choose_match_count,
    find_connected_components,
)
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    generate_prose,
    with_conflicting_columns,
)


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(shingle_sets: list[set], percent: int = 80) -> list[tuple]:
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(
            zip(shingle_sets, labels, strict=True)
        )
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate chain- and star-shaped clusters of near-duplicates above and below the similarity threshold.

    The corpus also includes excerpts and a passage shared by many documents.
    """
    rng = random.Random(seed)
    shared_passage = generate_prose(rng, 70)
    texts = [generate_prose(rng, rng.choice([3, 9, 30, 120])) for _ in range(20)]
    texts += [
        f"{shared_passage} {generate_prose(rng, rng.randint(1, 25))}" for _ in range(50)
    ]
    for _ in range(230):
        source = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, source, rng.randint(0, 3))
            if rng.random() < 0.8
            else source[len(source) // 6 :]
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60), (2, 100)])
def test_links_and_components_match_brute_force(spark, width, percent):
    texts = [
        *make_near_duplicate_corpus(seed=width),
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\twords",
        "ÉCHO",
        "écho",
    ]
    shingle_sets = [reference_shingles(text, width) for text in texts]
    corpus_df = with_conflicting_columns(
        documents(spark, texts), "node", "digest", "component_id"
    )
    join = JaccardJoin(corpus_df, width=width, percent=percent, chunk_bytes=8000)
    assert rows(join.components()) == reference_components(shingle_sets, percent)
    nodes = sorted(
        {
            texts.index(text)
            for text, shingles in zip(texts, shingle_sets, strict=True)
            if shingles
        }
    )
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(nodes, 2)
    )
    assert rows(join.links()) == [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= percent * union
    ]


def test_small_blocks_preserve_connected_components(spark):
    texts = make_near_duplicate_corpus(seed=7)
    join = JaccardJoin(documents(spark, texts), block_texts=4)
    assert rows(join.components()) == reference_components(
        [reference_shingles(text) for text in texts]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "sizes", [{"chunk_bytes": 100_000, "block_texts": 1000}, {"block_texts": 64}]
)
def test_join_cost_is_linear_for_large_near_duplicate_cluster(spark, sizes):
    rng = random.Random(1)
    original = generate_prose(rng, 200)
    texts = [
        *(apply_random_edits(rng, original, 1) for _ in range(600)),
        *["just a copy"] * 600,
    ]
    texts += [generate_prose(rng, 30) for _ in range(600)]
    join = JaccardJoin(documents(spark, texts), **sizes)
    with mock.patch.object(join, "_search", wraps=join._search) as search_spy:
        labels = [
            label for _, label in rows(join.components(), "doc_id", "component_id")
        ]
    assert labels == [0] * 600 + [600] * 600 + list(range(1200, 1800))
    tile_counts = [
        call.args[0].groupBy("cell", "block", "other_block").count()
        for call in search_spy.call_args_list
    ]
    sizes = [size for counts_df in tile_counts for (size,) in rows(counts_df, "count")]
    assert max(sizes) < 150 and sum(sizes) < 4 * 600


def test_component_requires_one_comparison_per_member():
    shingle_sets = [
        OrderedShingleSet(node, 105, 3, np.arange(100)) for node in range(500)
    ]
    with mock.patch("numpy.intersect1d", wraps=np.intersect1d) as intersect_spy:
        assert list(find_connected_components(shingle_sets, 80)) == [list(range(500))]
    assert intersect_spy.call_count == 499


def test_prefix_extends_until_first_frequent_shingle():
    frequencies = [[2] * 100, [2] * 23 + [5000] * 77, [2] * 21 + [5000] * 79, [2]]
    assert [
        choose_match_count(np.array(counts), len(counts), 80) for counts in frequencies
    ] == [8, 3, 1, 1]


def test_longer_prefix_requires_more_matches():
    two_match_set = OrderedShingleSet(1, 100, 1, np.array([0, 1, *range(1000, 1098)]))
    index = PrefixIndex([two_match_set], 80)
    assert [
        index.candidates(OrderedShingleSet(0, 100, matches, np.arange(100)))
        for matches in (1, 2, 3)
    ] == [[0], [0], []]


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    long_text = make_long_text()
    words = [f"w{i}" for i in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    corpus = [
        (2, long_text),
        (1, f"a {long_text}"),
        (3, None),
        (4, None),
        (5, "twice"),
        (5, "twice"),
        (None, "twice"),
    ]
    doc_ids, texts = zip(
        *corpus,
        (6, " ".join(words)),
        (7, at_threshold),
        (8, below_threshold),
        strict=True,
    )
    corpus = with_conflicting_columns(
        documents(spark, list(texts), doc_id=doc_ids), "key", "is_first", "n"
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in (None, 1, 3, 4, 5, 6, 8)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
