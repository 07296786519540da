"""End-to-end refresh tests covering stored input reuse, failure recovery and the CLI."""

import csv
import json
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from lapledger import cli
from lapledger.plans.refresh import (
    PUBLISHED_TABLES,
    Home,
    publish_with_quarantine,
    refresh,
)
from lapledger.reports.maps import leaderboard_export
from lapledger.sources.tables import read_table
from lapledger.storage import snapshots
from lapledger.storage.targets import FolderTarget
from tests.compare import make_failing_df, rows
from tests.leagues import BASE_TIME, make_golden_league, make_record, write_league


class FailingConnection(FolderTarget):
    """Target that simulates an outage when publishing the third table, campaign_stats."""

    def adopt(self, table, staged):
        if table == "campaign_stats":
            raise OSError("made-up outage")
        super().adopt(table, staged)


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_failed_run_leaves_no_snapshot_and_rerun_repairs_tables(
    spark, golden, tmp_path
):
    league = make_golden_league()
    league["race_records"].append(make_record("m3", "p5", 70000))
    updated_dir = write_league(tmp_path / "later", **league)
    home = Home(spark, str(tmp_path / "home"))

    def get_published_points():
        return [
            sum(points for (points,) in rows(home.tables.read(name), "points"))
            for name in table_names
        ]

    table_names = ("map_records", "campaign_stats")
    first_run = refresh(spark, golden, home.folder, BASE_TIME)
    assert (
        first_run.succeeded,
        first_run.players,
        first_run.maps,
        first_run.records,
    ) == (True, 5, 6, 12)
    assert get_published_points() == [18, 18]

    failed_run = refresh(
        spark,
        updated_dir,
        home.folder,
        BASE_TIME + timedelta(1),
        target=FailingConnection(spark, home.tables.folder),
    )
    assert (failed_run.succeeded, failed_run.error) == (False, "made-up outage")
    assert get_published_points() == [19, 18]
    assert (
        home.archive.stamps("map_records")
        == home.archive.stamps("map_stats")
        == [first_run.stamp]
    )

    rerun = refresh(spark, updated_dir, home.folder, BASE_TIME + timedelta(2))
    assert get_published_points() == [19, 19]
    assert home.archive.stamps("map_stats") == [first_run.stamp, rerun.stamp]


def test_mid_write_failure_leaves_all_tables_readable(spark, golden, tmp_path):
    home = Home(spark, str(tmp_path))
    refresh(spark, golden, home.folder, BASE_TIME)
    rows_before = [rows(home.tables.read(table)) for table in PUBLISHED_TABLES]
    failing_inputs = {
        "race_records": make_failing_df(read_table(spark, golden, "race_records"))
    }
    assert (
        "made-up outage"
        in refresh(spark, golden, home.folder, BASE_TIME, inputs=failing_inputs).error
    )
    with pytest.raises(Exception, match="outage"):
        home.tables.replace("player_data", make_failing_df(spark.range(3)))
    assert [rows(home.tables.read(table)) for table in PUBLISHED_TABLES] == rows_before
    assert not list(tmp_path.rglob("_draft-*"))


@pytest.mark.parametrize("column", ["points_str", "map_level"])
def test_run_is_archived_only_if_both_snapshots_are_written(
    spark, golden, tmp_path, monkeypatch, column
):
    original_write = snapshots.write_csv
    monkeypatch.setattr(
        snapshots,
        "write_csv",
        lambda df, path: original_write(
            make_failing_df(df) if column in df.columns else df, path
        ),
    )
    assert not refresh(spark, golden, str(tmp_path), BASE_TIME).succeeded
    assert list((tmp_path / "archive").iterdir()) == []


def test_each_table_is_written_to_parquet_once(spark, golden, tmp_path, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_paths.append(path) or original_write(self, path),
    )
    assert refresh(spark, golden, str(tmp_path), BASE_TIME).succeeded
    assert len(written_paths) == len(PUBLISHED_TABLES)


def test_refresh_command_quarantines_oversized_rows_idempotently(
    spark, command, season, tmp_path, capsys
):
    home = Home(spark, str(tmp_path))
    with pytest.raises(ValueError, match="200 characters"):
        command("refresh", season, tmp_path, "--max-length", 200)
    assert list((tmp_path / "tables").iterdir()) == []
    for _ in range(2):
        assert (
            command("refresh", season, tmp_path, "--max-length", 200, "--quarantine")
            == 0
        )
        report = json.loads(capsys.readouterr().out)
        quarantined_df = home.quarantine.read("map_stats")
        assert 0 < report["quarantined"]["map_stats"] == quarantined_df.count()
        assert (
            quarantined_df.count() + home.tables.read("map_stats").count()
            == report["maps"]
        )
    assert max(len(text or "") for (text,) in rows(quarantined_df, "points_str")) > 200


def test_stored_inputs_are_reused_unless_forced_but_favorites_are_always_read(
    spark, golden, tmp_path
):
    league = make_golden_league()
    league["team_list"].pop()
    league["official_campaigns"].pop()
    league["favorite_list"] += [
        (2, "u7", "m7", "New", "p2"),
        (3, "u8", "m8", "Newer", "p2"),
    ]
    updated_dir = write_league(tmp_path / "later", **league)
    home_dir = str(tmp_path / "home")
    reports = [
        refresh(spark, golden, home_dir),
        refresh(spark, updated_dir, home_dir),
        refresh(spark, updated_dir, home_dir, force=True),
    ]
    assert [(report.players, report.maps) for report in reports] == [
        (5, 6),
        (5, 8),
        (4, 7),
    ]


def test_publish_quarantines_oversized_rows_untruncated_or_raises_in_strict_mode(
    spark, tmp_path
):
    summary_df = spark.createDataFrame(
        [("fits", "0," * 99 + "0"), ("long", "0," * 100 + "0")],
        "name string, list string",
    )
    target = FolderTarget(spark, str(tmp_path / "tables"))
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(ValueError, match="list"):
        publish_with_quarantine(
            "summary", summary_df, target, quarantine_path, strict=True
        )
    assert list(tmp_path.iterdir()) == []
    publish_with_quarantine("summary", summary_df, target, quarantine_path)
    assert rows(target.read("summary"), "name") == [("fits",)]
    assert rows(spark.read.parquet(quarantine_path)) == [
        ("long", "0," * 100 + "0", "list")
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_leaderboard_export_preserves_row_order_across_files(
    spark, small_season, tmp_path
):
    exported_df = leaderboard_export(spark, small_season, out=str(tmp_path))
    files = sorted(tmp_path.glob("leaderboards/*.csv"))
    line_numbers = [
        int(row["line_no"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, exported_df.count() + 1))


def test_refresh_command_prints_report_and_publishes_database_compatible_tables(
    spark, command, golden, tmp_path, capsys
):
    assert (
        command(
            "refresh",
            golden,
            tmp_path,
            "--run-time",
            "2024-06-02T05:00+02:00",
            "--max-maps",
            5,
        )
        == 0
    )
    expected = {
        "succeeded": True,
        "stamp": "2024-06-02-03-00-00",
        "players": 5,
        "maps": 5,
        "records": 11,
        "error": None,
    }
    assert json.loads(capsys.readouterr().out) == expected | {
        "quarantined": dict.fromkeys(PUBLISHED_TABLES, 0)
    }
    summary_df = (
        Home(spark, str(tmp_path)).tables.read("map_stats").where("campaign = 'Spring'")
    )
    assert rows(summary_df, "username", "multi_user", "untied") == [
        (None, None, None),
        ("ann", 1, 0),
        ("bob", 1, 1),
    ]


def test_refresh_command_fails_when_database_is_unreachable(
    command, golden, tmp_path, capsys
):
    assert (
        command("refresh", golden, tmp_path, "--jdbc-url", "jdbc:made-up:league") == 1
    )
    assert json.loads(capsys.readouterr().out)["succeeded"] is False
    assert not (tmp_path / "archive").exists()


def test_run_and_list_commands(spark, command, golden, tmp_path, capsys):
    assert command("list") == 0
    assert "campaign_stats" in capsys.readouterr().out
    assert (
        command(
            "run",
            "player_data",
            golden,
            "--out",
            tmp_path,
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
    assert list((tmp_path / "store" / "roster").glob("*.csv"))
    with pytest.raises(SystemExit, match="no query"):
        command("run", "nonsense", golden)
