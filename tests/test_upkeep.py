"""Tests that ingestion, erasure and compaction leave the same stored state as a full refresh on the updated inputs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lapledger.plans.intake import refresh_from_landed, open_rejected_table
from lapledger.plans.refresh import ARCHIVED_TABLES, PUBLISHED_TABLES, Home
from tests.compare import rows
from tests.leagues import (
    BASE_TIME,
    make_golden_league,
    make_random_league,
    playlist,
    make_record,
    to_record_entry,
    write_league,
)


def snapshot_tables(home):
    published_rows = {
        table: rows(home.tables.read(table)) for table in PUBLISHED_TABLES
    }
    return published_rows, {
        table: rows(home.archive.read(table, schema))
        for table, schema in ARCHIVED_TABLES.items()
    }


def test_refresh_from_landed_updates_standings_and_is_idempotent(spark, tmp_path):
    league = make_golden_league()
    league["official_campaigns"][1] = (1, "Summer", playlist("u4", "u7"))
    league["account_lookups"].append((2, BASE_TIME, '{"zoe": "p9"}'))
    entries = [
        to_record_entry(make_record("m7", "p5", 5000)),
        to_record_entry(make_record("m2", "p4", 20_000)),
        {"mapId": "m1"},
    ]
    details = {"mapList": [{"uid": "u7", "mapId": "m7", "name": "Summer - 12"}]}
    responses = [("records", 200, json.dumps(entries))] * 2 + [
        ("details", 200, json.dumps(details)),
        ("club", 502, ""),
    ]
    league["landed_responses"] = [
        (response_id, endpoint, BASE_TIME, *rest)
        for response_id, (endpoint, *rest) in enumerate(responses)
    ]
    league["team_edits"] = [
        (1, BASE_TIME, "remove", "ann", None),
        (2, BASE_TIME, "set", "zoe", "gold"),
    ]
    data_dir = write_league(tmp_path / "input", **league)
    home = Home(spark, str(tmp_path / "home"))

    assert rows(
        refresh_from_landed(spark, data_dir, home.folder).where(
            "old_points > 0 OR new_points > 0"
        )
    ) == [
        ("Favorites", "blue", 1, 0, "dee", ""),
        ("Spring", "blue", 4, 4, "cy", "cy"),
        ("Spring", "gold", None, 3, None, "zoe"),
        ("Spring", "red", 6, 2, "ann", "bob"),
        ("Summer", "green", 0, 1, "", "eve"),
        ("Training", "blue", 3, 4, "cy", "cy"),
        ("Training", "red", 4, 2, "ann", "bob"),
    ]
    assert home.archive.stamps("map_stats") == [
        "2025-01-01-04-00-00",
        "2025-01-09-04-00-00",
    ]
    first_run_snapshot = snapshot_tables(home)
    assert (
        refresh_from_landed(spark, data_dir, home.folder)
        .where("NOT old_points <=> new_points")
        .isEmpty()
    )
    assert snapshot_tables(home) == first_run_snapshot
    rejected = rows(
        open_rejected_table(home).read(), "response_id", "entry_pos", "verdict"
    )
    assert rejected == [
        (0, 2, "missing_id"),
        (1, 2, "missing_id"),
        (3, None, "http_error"),
    ]
