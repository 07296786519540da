"""Tests for forest-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.neighbours import ForestSettings, find_nearest_neighbours
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("clusters", "settings"),
    [(1, ForestSettings()), (200, ForestSettings(candidates=400, block_size=100))],
)
def test_recall_and_exact_scores(spark, clusters, settings):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(16_000, 64)) + rng.choice(
        2 * rng.normal(size=(clusters, 64)), 16_000
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )
    results = rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 100 = 0"), settings=settings
        )
    )
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 16_000, 100) for rank in range(1, 11)
    ]
    hits = 0
    for start in range(0, len(results), 10):
        queries, _, neighbours, scores = map(
            list, zip(*results[start : start + 10], strict=True)
        )
        distances = np.linalg.norm(points - points[queries[0]], axis=1)
        assert (
            scores == sorted(scores) == pytest.approx(distances[neighbours], rel=1e-12)
        )
        hits += np.isin(neighbours, np.argsort(distances)[1:11]).sum()
    assert hits >= 0.9 * len(results)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0])] * 2 + [
        (4, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (2, [4.0, 4.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "key", "shard", "rank", "score")
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert rows(neighbours_df) == [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 5.0)]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_handles_skew_from_duplicate_vectors(spark):
    vectors_df = spark.range(900).selectExpr(
        "id AS vec_id", "if(id % 3 = 0, array(1D, 2D), array(id, 9D)) AS embedding"
    )
    settings = ForestSettings(trees=4, leaf_size=8, candidates=30, shard_size=300)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 600"), settings=settings
    )
    assert rows(neighbours_df, "vec_id", "score") == [
        (vec_id, 0) for vec_id in range(0, 30, 3)
    ]
