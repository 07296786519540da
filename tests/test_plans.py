"""Check that physical plans are suitable for large, skewed datasets."""

import pytest

from lapledger.league.scoring import score_entries
from lapledger.plans.league import campaign_stats, map_records, map_stats
from lapledger.reports.estimates import approx_busiest_maps


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("query", [map_records, map_stats, campaign_stats])
def test_main_tables_avoid_python_udfs_cartesian_joins_broadcasts_and_single_partitions(
    spark, small_season, plan_of, query
):
    plan = plan_of(query(spark, small_season))
    assert [
        keyword
        for keyword in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if keyword in plan
    ] == []


@pytest.mark.parametrize("query", [map_records, map_stats, campaign_stats])
def test_every_window_has_partial_group_limit_before_shuffle(
    spark, small_season, plan_of, query
):
    lines = plan_of(query(spark, small_season)).splitlines()
    partial_limits = [
        line
        for line in lines
        if "WindowGroupLimit" in line and line.endswith("Partial")
    ]
    assert (
        len(partial_limits) == len([line for line in lines if "- Window [" in line]) > 0
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_season, plan_of):
    plan = plan_of(campaign_stats(spark, small_season), "formatted")
    assert (
        "GreaterThanOrEqual(record_score.time_ms,1)" in plan
        and "fetched_at" not in plan
    )
    assert "record_score" not in plan_of(
        approx_busiest_maps(spark, small_season), "formatted"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scoring_splits_skewed_map_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    entries_df = spark.range(90_000, numPartitions=16).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS map_id",
        "pmod(xxhash64(id), 1000000) + 1 AS record_time",
    )
    catalog_df = spark.range(1000).selectExpr(
        "'Cup' AS campaign", "string(id) AS map_name", "string(id) AS map_id"
    )
    partition_ids = (
        score_entries(entries_df, catalog_df)
        .selectExpr("spark_partition_id() AS task", "points")
        .toArrow()["task"]
    )
    assert (
        max(partition["counts"].as_py() for partition in partition_ids.value_counts())
        < 9000
    )
