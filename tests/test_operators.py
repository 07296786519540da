"""Test the operators against brute-force results, using multi-partition data with a hot key."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, length, spark_partition_id

from lapledger.operators.codes import IdCodes
from lapledger.operators.graph import (
    connected_components,
    page_rank,
    shortest_distances,
)
from lapledger.operators.joins import (
    cross_join_labels,
    join_static,
    split_by_bloom_filter,
    skew_join,
)
from lapledger.operators.ordering import (
    Running,
    as_of_join,
    with_global_row_number,
    with_group_row_number,
    with_preceding_aggregates,
    top_k,
)
from lapledger.operators.ranks import quantiles, with_rank
from lapledger.operators.regression import ridge_over_edges, fit_ridge_per_group
from lapledger.operators.salting import find_hot_keys, prepartitioned
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

RNG = random.Random(7)
KEYS = ["hot"] * 6 + ["a", "b", "", "🐌", "\uffee", None]
VALUES = [-70_000, -3, 0, 0, 5, 5, 5, 65_535, 65_536, 10**15, *range(100, 130)]
DATA = [(serial, RNG.choice(KEYS), RNG.choice(VALUES)) for serial in range(400)] + [
    (400, "lone", 1)
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(DATA, "serial bigint, key string, value bigint")


def get_values_for_key(key):
    return [value for _, row_key, value in DATA if row_key == key]


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("slice_by", [None, "serial div 37"])
def test_preceding_aggregates_accumulate_across_slices(table, slice_by):
    aggregates = {
        "total": Running.sum("value"),
        "low": Running.min("value"),
        "high": Running.max("value"),
    }
    result_df = with_preceding_aggregates(
        table, ["key"], ["serial"], slice_by and expr(slice_by), **aggregates
    )
    expected = []
    for serial, key, value in DATA:
        preceding = [other for _, other_key, other in DATA[:serial] if other_key == key]
        expected.append(
            (
                serial,
                key,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    assert rows(result_df) == expected


def test_global_row_number_is_ordered_across_partitions(table):
    numbered_df = with_global_row_number(table, [desc("value"), "serial"], "place")
    sorted_rows = sorted(DATA, key=lambda row: (-row[2], row[0]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert get_max_partition_size(numbered_df) < len(DATA) / 4


def test_rows_are_numbered_within_groups(table):
    expected = [
        (
            serial,
            sum(other == key for _, other, _ in DATA[:serial]),
            len(get_values_for_key(key)),
        )
        for serial, key, _ in DATA
    ]
    assert (
        rows(
            with_group_row_number(table, ["key"], ["serial"], "place"),
            "serial",
            "place",
            "group_size",
        )
        == expected
    )


def test_top_k(table):
    expected = {
        (key, *pair)
        for _, key, _ in DATA
        for pair in enumerate(sorted(get_values_for_key(key))[:3], start=1)
    }
    assert (
        set(rows(top_k(table, ["key"], ["value"], 3), "key", "position", "value"))
        == expected
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_a_rank(table, descending):
    expected = [
        (
            serial,
            1
            + sum(
                other > value if descending else other < value
                for other in get_values_for_key(key)
            ),
        )
        for serial, key, value in DATA
    ]
    assert (
        rows(with_rank(table, ["key"], "value", "place", descending), "serial", "place")
        == expected
    )


def test_quantiles_are_exact(table):
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = set()
    for _, key, _ in DATA:
        sorted_values = sorted(get_values_for_key(key))
        expected.add(
            (
                key,
                len(sorted_values),
                *(
                    sorted_values[math.ceil(p * len(sorted_values)) - 1]
                    for p in probabilities.values()
                ),
            )
        )
    assert set(rows(quantiles(table, ["key"], "value", **probabilities))) == expected


def test_as_of_join_includes_change_at_equal_timestamp(spark):
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 9), ("b", 1), ("b", 2), ("c", 1)],
        "key string, at int",
    )
    history = [("a", None, "start"), ("a", 5, "five"), ("a", 7, None), ("b", 2, "two")]
    changes_df = spark.createDataFrame(history, "key string, at int, state string")
    states = [
        state
        for *_, state in rows(as_of_join(events_df, changes_df, ["key"], "at", "state"))
    ]
    assert states == ["start", "five", None, None, "two", None]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skew_join_preserves_cardinality_and_matches_null_keys(
    table, configure, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    lookup_df = table.groupBy("key").count().where("NOT key <=> 'a'")
    joined_dfs = {
        how: skew_join(table, lookup_df, "key", how)
        for how in ("inner", "left", "left_semi", "left_anti")
    }
    expected = [
        (*row, None if row[1] == "a" else len(get_values_for_key(row[1])))
        for row in DATA
    ]
    assert rows(joined_dfs["left"]) == expected
    assert rows(joined_dfs["inner"]) == [row for row in expected if row[1] != "a"]
    assert rows(joined_dfs["left_semi"]) == [row for row in DATA if row[1] != "a"]
    assert rows(joined_dfs["left_anti"]) == [row for row in DATA if row[1] == "a"]
    assert adaptive == "true" or get_max_partition_size(joined_dfs["inner"]) < len(
        get_values_for_key("hot")
    )


@pytest.mark.parametrize("max_inline", [100, 2])
def test_cross_join_labels_returns_same_rows_inline_and_tiled(spark, table, max_inline):
    joined_df = cross_join_labels(spark.range(5), table.select("key"), max_inline)
    assert Counter(rows(joined_df)) == Counter(
        {(row_id, key) for row_id in range(5) for _, key, _ in DATA}
    )


def test_hot_key_is_salted_across_partitions(table):
    table = table.dropna()
    assert set(find_hot_keys(table, "key", partitions=8, min_rows=60)) == {"hot"}
    with prepartitioned(table, "key", salt_by="serial", min_rows=10) as join:
        joined_df = join(table.groupBy("key").count())
        expected = [
            (serial, len(get_values_for_key(key)))
            for serial, key, _ in DATA
            if key is not None
        ]
        assert rows(joined_df, "serial", "count") == expected
        assert (
            joined_df.where("key = 'hot'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )


@pytest.mark.parametrize("max_broadcast", [100, 1])
def test_stream_static_join_avoids_skew_with_broadcast_or_salting(
    spark, table, tmp_path, max_broadcast
):
    table.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(table.schema).parquet(f"{tmp_path}/in")
    joined_df = join_static(
        stream_df, table.groupBy("key").count(), "key", max_broadcast
    )
    writer = joined_df.withColumn("task", spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    result_df = spark.read.parquet(f"{tmp_path}/out")
    expected = [
        (serial, len(get_values_for_key(key)))
        for serial, key, _ in DATA
        if key is not None
    ]
    assert rows(result_df, "serial", "count") == expected
    assert max(Counter(rows(result_df, "task")).values()) < len(
        get_values_for_key("hot")
    )


def test_ridge_coefficients_match_closed_form_solution(spark):
    samples = {
        key: np.random.default_rng(size).normal(size=(size, 4))
        for key, size in (("hot", 90), ("lone", 1))
    }
    samples["flat"] = np.zeros((5, 4))
    data = [
        (key, *sample) for key, matrix in samples.items() for sample in matrix.tolist()
    ]
    df = spark.createDataFrame(
        data, "key string, a double, b double, c double, y double"
    )
    for key, size, *coefficients in rows(
        fit_ridge_per_group(df, "key", ["a", "b", "c"], "y", penalty=0.5)
    ):
        x, y = samples[key][:, :3], samples.pop(key)[:, 3]
        assert size == len(y)
        assert coefficients == pytest.approx(
            np.linalg.solve(x.T @ x + 0.5 * np.eye(3), x.T @ y)
        )
    assert not samples


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 250), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9, leaf) for leaf in range(3, 9)),
        (1, 2),
        (2, 1),
        (50, 50),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert rows(result_df) == [
        (node, min(component))
        for component in ([1, 2], range(3, 10), sorted(chain))
        for node in component
    ]


def test_shortest_distances_prefer_shorter_path_with_more_hops(spark):
    edges = [
        ("a", "d", 9),
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "d", 1),
        ("d", "e", 2),
        ("e", "a", 1),
        ("z", "a", 1),
    ]
    sources_df = spark.createDataFrame([("a",)], "node string")
    result_df = shortest_distances(
        sources_df,
        spark.createDataFrame(edges, "source string, target string, length int"),
    )
    assert rows(result_df) == [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 5)]


def test_page_rank_with_duplicate_edges_and_dangling_nodes(spark):
    nodes = "abcde"
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("d", "a")]
    ranks = dict.fromkeys(nodes, 0.2)
    for _ in range(3):
        contributions = dict.fromkeys(nodes, 0.0)
        for node in nodes:
            targets = [target for source, target in edges if source == node] or nodes
            for target in targets:
                contributions[target] += ranks[node] / len(targets)
        ranks = {
            node: 0.15 / 5 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    result_df = page_rank(
        nodes_df,
        spark.createDataFrame(edges, "source string, target string"),
        iterations=3,
    )
    assert dict(rows(result_df, "node", "rank")) == pytest.approx(ranks, rel=1e-12)
    assert rows(result_df, "node", "links_in") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 0),
        ("e", 0),
    ]


def test_id_codes_round_trip_and_ranks_preserve_sort_order(table):
    ids_df = table.selectExpr("serial", "key AS map_id")
    codes = IdCodes.covering(ids_df)
    ranked_df = codes.to_ranks(codes.encode(ids_df), "map_id")
    ranks = {
        key: rank
        for rank, key in enumerate(
            sorted({key for _, key, _ in DATA} - {None}), start=1
        )
    }
    assert rows(ranked_df) == [(serial, ranks.get(key)) for serial, key, _ in DATA]
    assert (
        rows(codes.decode(codes.encode(ids_df), "map_id"))
        == rows(codes.from_ranks(ranked_df, "map_id"))
        == rows(ids_df)
    )


def test_id_codes_stay_unique_on_hash_collision(table, monkeypatch):
    original_code = IdCodes.code
    monkeypatch.setattr(
        IdCodes,
        "code",
        lambda self, name: original_code(self, name) if self.attempt else length(name),
    )
    ids_df = table.selectExpr("key AS map_id").distinct()
    assert IdCodes.covering(ids_df).encode(ids_df).distinct().count() == ids_df.count()


@pytest.mark.parametrize("min_rows", [60, 1000])
def test_blockwise_ridge_matches_join_based_ridge_with_and_without_hot_key(
    spark, table, min_rows
):
    edges_df = table.dropna().selectExpr(
        "key", "serial % 23 AS other", "sin(serial) AS y"
    )
    features_df = spark.range(23).selectExpr(
        "id AS other", "cos(id) AS a", "sqrt(id) AS b"
    )
    expected = rows(
        fit_ridge_per_group(
            edges_df.join(features_df, "other"), "key", ["a", "b"], "y", 0.5
        )
    )
    with ridge_over_edges(
        edges_df, "key", "other", ["a", "b"], "y", 0.5, min_rows
    ) as solve:
        assert rows(solve(features_df)) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_keeps_all_rows_and_has_no_false_negatives(table, words):
    matching_df = table.where("serial % 10 = 0")
    candidates, non_matches = map(
        rows,
        split_by_bloom_filter(
            table,
            matching_df.selectExpr("int(serial)", "key"),
            ["serial", "key"],
            words,
        ),
    )
    assert sorted(candidates + non_matches) == DATA and set(rows(matching_df)) <= set(
        candidates
    )
    assert words == 1 or len(candidates) < 50
