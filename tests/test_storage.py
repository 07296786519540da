"""Tests for storage round trips and recovery from failed writes."""

from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from lapledger.storage.csv_files import (
    read_csv,
    read_through_cache,
    overwrite_csv,
    write_csv,
)
from lapledger.storage.folders import (
    StagingFolder,
    new_temp_path,
    list_backups,
    get_shared_root,
    overwrite_parquet,
    commit_staged_folders,
)
from lapledger.storage.snapshots import SnapshotArchive, format_run_stamp
from lapledger.storage.targets import FolderTarget, JdbcTarget, publish
from lapledger.storage.versioned import AppendLog, KeyedTable
from tests.compare import make_failing_df, rows
from tests.leagues import EDGE_CASE_STRINGS, BASE_TIME

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_csv_round_trip_preserves_edge_case_strings_nulls_and_timestamps(
    spark, tmp_path
):
    values = [
        (text, text, 7, True, BASE_TIME + timedelta(microseconds=1))
        for text in [*EDGE_CASE_STRINGS, "", "x" * 2_000_000]
    ]
    values += [(None,) * 5, ("first", "last", None, False, None)]
    df = spark.createDataFrame(
        values, "first string, last string, number bigint, flag boolean, at timestamp"
    )
    df = df.select("first", "number", "flag", "at", "last")
    assert rows(overwrite_csv(df, str(tmp_path / "table"))) == rows(df)


@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a ,"\\\r\n\t\x00#🐌', max_size=6)] * 2),
        min_size=80,
        max_size=200,
    )
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, values):
    df = spark.createDataFrame(values, "left string, right string")
    assert rows(overwrite_csv(df, new_temp_path(spark, "csv"))) == rows(df)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(
        spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), str(tmp_path / "table")
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "table"), "name string, value bigint").collect()


def test_read_through_cache_builds_on_miss_after_failure_and_when_forced(
    spark, tmp_path
):
    def read_cached(build, force=False):
        cached = read_through_cache(
            spark, str(tmp_path / "copy"), "id bigint", build, force
        )
        return cached.rows.count(), cached.rebuilt

    with pytest.raises(Exception, match="outage"):
        read_cached(lambda: make_failing_df(spark.range(9)))
    assert read_cached(lambda: spark.range(1)) == (1, True)
    assert read_cached(lambda: pytest.fail("A hit must not build.")) == (1, False)
    with pytest.raises(Exception, match="outage"):
        read_cached(lambda: make_failing_df(spark.range(9)), force=True)
    assert read_cached(
        lambda: pytest.fail("A failed rebuild must leave the copy.")
    ) == (1, False)
    assert read_cached(lambda: spark.range(0), force=True) == (0, True)
    assert read_cached(lambda: spark.range(3)) == (0, False)


def test_keyed_table_replaces_groups_and_deletes_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1)
    assert rows(table.read()) == []
    table.replace(
        spark.createDataFrame(
            [("a", 1), ("a", 2), ("b", 3), (None, 4)], KEY_VALUE_SCHEMA
        )
    )
    steps = [
        ([("a", 5, False), ("c", 6, False)], [(None, 4), ("a", 5), ("b", 3), ("c", 6)]),
        (
            [("b", None, True), (None, 7, False), ("c", None, True), ("c", 8, False)],
            [(None, 7), ("a", 5), ("c", 8)],
        ),
        ([("b", 9, False)], [(None, 7), ("a", 5), ("b", 9), ("c", 8)]),
        ([("a", None, True)], [(None, 7), ("b", 9), ("c", 8)]),
    ]
    for changes, expected in steps:
        table.upsert(
            spark.createDataFrame(changes, f"{KEY_VALUE_SCHEMA}, deleted boolean")
        )
        assert rows(table.read()) == expected
    assert rows(table.read(before=2)) == steps[0][1]
    assert table.superseded() == [
        f"{tmp_path}/version={version}/part=0" for version in range(3)
    ]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    initial_rows = [(str(key), key) for key in range(100)]
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=10).replace(
        spark.createDataFrame(initial_rows, KEY_VALUE_SCHEMA)
    )
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=3)
    update_df = spark.createDataFrame([("0", 7)], KEY_VALUE_SCHEMA)
    table.upsert(update_df)
    assert [
        len(list(tmp_path.glob(f"version={version}/part=*"))) for version in (0, 1)
    ] == [10, 1]
    assert rows(table.read()) == sorted([("0", 7), *initial_rows[1:]])
    assert ("0", 7) in rows(table.read(near=update_df)) and len(
        table.read(near=update_df).inputFiles()
    ) == 1


def test_append_log_compacts_small_files(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.COMPACT_AFTER = 2
    for value in range(5):
        log.append(spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA))
        assert len(log.read().inputFiles()) <= 2
    assert rows(log.read()) == [("a", value) for value in range(5)]


def test_partially_failed_commit_is_rolled_back(spark, tmp_path):
    first_path, second_path = (str(tmp_path / name) for name in ("first", "second"))
    overwrite_parquet(spark.range(1), first_path)
    with StagingFolder(spark, str(tmp_path)) as written, StagingFolder(
        spark, str(tmp_path)
    ) as missing, pytest.raises(Exception):
        spark.range(2).write.parquet(written.folder)
        commit_staged_folders({first_path: written, second_path: missing})
    assert (
        spark.read.parquet(first_path).count() == 1
        and list_backups(spark, first_path) == []
    )
    assert overwrite_parquet(spark.range(3), first_path).count() == 3
    assert spark.read.parquet(*list_backups(spark, first_path)).count() == 1


def test_versioned_writes_are_atomic_and_idempotent(spark, tmp_path):
    first_df, second_df = (
        spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA) for value in (1, 2)
    )
    table = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"])
    log = AppendLog(spark, f"{tmp_path}/log", KEY_VALUE_SCHEMA)
    for write, read in ((table.upsert, table.read), (log.append, log.read)):
        with pytest.raises(Exception, match="outage"):
            write(make_failing_df(first_df), 0)
        assert rows(read()) == []
        write(first_df, 0)
        write(second_df, 0)
        assert rows(read()) == [("a", 1)]


def test_repeated_run_stamp_overwrites_only_its_own_snapshot(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        archive.read("scores", KEY_VALUE_SCHEMA)
    for stamp, value in (("2024-02", 1), ("2024-01", 2), ("2024-02", 3)):
        archive.write(
            "scores", stamp, spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA)
        )
    with pytest.raises(Exception, match="outage"):
        archive.write(
            "scores",
            "2024-03",
            make_failing_df(spark.createDataFrame([("a", 4)], KEY_VALUE_SCHEMA)),
        )
    with pytest.raises(Exception, match="outage"):
        archive.write(
            "scores",
            "2024-02",
            make_failing_df(spark.createDataFrame([("a", 4)], KEY_VALUE_SCHEMA)),
        )
    assert archive.stamps("scores") == ["2024-01", "2024-02"]
    assert rows(archive.read("scores", KEY_VALUE_SCHEMA)) == [
        ("2024-01", "a", 2),
        ("2024-02", "a", 3),
    ]


def test_run_stamps_are_formatted_in_utc():
    utc_time = datetime(2025, 1, 1, 4, tzinfo=UTC)
    equivalent_times = [
        utc_time,
        utc_time.replace(tzinfo=None),
        utc_time.astimezone(timezone(timedelta(hours=-5))),
    ]
    assert {format_run_stamp(timestamp) for timestamp in equivalent_times} == {
        "2025-01-01-04-00-00"
    }


@pytest.mark.parametrize(
    ("bad_column", "error"), [("1.5D", TypeError), ("repeat('x', 201)", ValueError)]
)
def test_publish_writes_nothing_if_any_table_fails_validation(
    spark, tmp_path, bad_column, error
):
    tables = {
        "good": spark.range(1),
        "bad": spark.range(1).selectExpr(f"{bad_column} AS value"),
    }
    with pytest.raises(error, match="value"):
        publish(tables, FolderTarget(spark, str(tmp_path)), max_length=200)
    assert list(tmp_path.iterdir()) == []


def test_jdbc_target_overwrites_with_varchar_columns(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    # The URL and password are dummy values; no database is contacted.
    target = JdbcTarget(
        spark,
        "jdbc:example://league",
        {"password": "made-up"},
        text_length=200,
        connections=4,
    )
    publish({"scores": spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)}, target)
    ((args, kwargs),) = calls
    assert (*args, kwargs["mode"]) == ("jdbc:example://league", "scores", "overwrite")
    expected_properties = {
        "password": "made-up",
        "numPartitions": "4",
        "createTableColumnTypes": "key VARCHAR(200)",
    }
    assert expected_properties.items() <= kwargs["properties"].items()
    assert "made-up" not in repr(target)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    folder = new_temp_path(spark, "example")
    assert Path(folder).parent == Path(spark.sparkContext.getCheckpointDir())
    assert folder != new_temp_path(spark, "example")
