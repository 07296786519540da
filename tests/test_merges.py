"""Test that merges are idempotent and independent of input order and batching."""

import pytest

from lapledger.league.standings import player_totals
from lapledger.plans import merges
from lapledger.plans.league import League
from lapledger.sources.schemas import INPUT_SCHEMAS
from lapledger.storage.versioned import KeyedTable
from tests.compare import rows
from tests.leagues import (
    BASE_TIME,
    make_golden_league,
    make_random_league,
    make_record,
    write_league,
)


def stored(spark, base_dir, table_name):
    return KeyedTable(
        spark, f"{base_dir}/{table_name}", *merges.STORED_TABLES[table_name]
    )


@pytest.mark.parametrize(
    "query", [merges.merge_landed_records, merges.merge_map_details]
)
def test_upsert_is_idempotent(spark, messy, tmp_path, query):
    first_run, second_run = (rows(query(spark, messy, str(tmp_path))) for _ in range(2))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]


def test_published_totals_match_recomputed_totals(spark, messy, tmp_path):
    changes_df = merges.publish_changes(spark, messy, str(tmp_path))
    assert {action for (action,) in rows(changes_df, "action")} == {
        "insert",
        "update",
        "delete",
    }
    table = stored(spark, tmp_path, "player_totals")
    expected = rows(player_totals(League(spark, messy).scored_times))
    assert rows(table.read()) == expected
    merges.apply_totals_changes(table, changes_df)
    assert rows(table.read()) == expected


def test_rescoring_writes_only_affected_buckets_and_matches_full_recompute(
    spark, golden, tmp_path
):
    new_records = [
        make_record("m2", "p5", 29000),
        make_record("m2", "p2", 99000),
        make_record("m3", "p1", 5000),
        make_record("m9", "p1", 1),
    ]
    new_records_df = League(
        spark, write_league(tmp_path / "landed", race_records=new_records)
    ).records
    full_dataset = make_golden_league()
    full_dataset["race_records"] += new_records
    league = League(spark, golden)
    table = merges.open_stored_table(spark, str(tmp_path), "map_records", league.scored)

    assert rows(
        merges.rescore_maps(table, new_records_df, league.catalog, league.roster)
    ) == [
        ("m2", "p5", None, 29000, None, 3),
        ("m3", "p1", None, 5000, None, 1),
    ]
    affected_df = table.read(
        near=spark.createDataFrame([("m2",), ("m3",)], "map_id string")
    )
    assert sorted(
        spark.read.parquet(f"{table.folder}/version=1").inputFiles()
    ) == sorted(affected_df.inputFiles())
    assert (
        rows(merges.rescore_maps(table, new_records_df, league.catalog, league.roster))
        == []
    )
    assert rows(table.read()) == rows(
        League(spark, write_league(tmp_path / "all", **full_dataset)).scored()
    )


def test_merges_edits_from_out_of_order_batches(spark, messy, tmp_path):
    league = make_random_league(seed=1)
    edits = sorted(league["team_edits"], key=lambda edit: edit[1], reverse=True)
    for batch_id, batch in enumerate([edits[:40], edits[40:], edits[20:60]]):
        feed_dir = write_league(
            tmp_path / f"feed-{batch_id}",
            team_list=league["team_list"],
            team_edits=batch,
        )
        merged_df = merges.merge_team_edits(spark, feed_dir, str(tmp_path / "out"))
    assert rows(merged_df) == rows(merges.merge_team_edits(spark, messy))


def test_backdated_edit_does_not_restore_deleted_name(spark, tmp_path):
    feed_dir = write_league(
        tmp_path,
        team_list=[("ann", "red")],
        team_edits=[(1, BASE_TIME, "remove", "ann", None)],
    )
    merges.merge_team_edits(spark, feed_dir, str(tmp_path / "out"))
    table = stored(spark, tmp_path / "out", "team_list")
    backdated_df = spark.createDataFrame(
        [(2, BASE_TIME.replace(month=1), "set", "ann", "blue")],
        INPUT_SCHEMAS["team_edits"],
    )
    merges.apply_team_edits(table, backdated_df)
    assert rows(table.read().where("NOT removed")) == []
