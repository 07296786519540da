"""Tests that streaming tables produce the same results regardless of batching, input order and restarts."""

import json
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapledger.cli import discover_queries
from lapledger.definitions import definitions
from lapledger.plans.league import League
from lapledger.sources.raw_files import stream_response_files
from lapledger.storage import versioned
from lapledger.streaming.closing import DailyDriveCounts
from lapledger.streaming.debuts import TransferDebuts
from lapledger.streaming.inbox import ARRIVAL_TIME_COLUMNS, stream_parquet_files
from lapledger.streaming.leaders import LeadChanges, LiveLeaders
from lapledger.streaming.live import LiveTable, backfill
from lapledger.streaming.records import IngestedDrives, LiveBests
from lapledger.streaming.sessions import PlaySessions
from lapledger.streaming.standings import LiveStandings, TeamActivity
from tests.compare import assert_frame_equal, make_failing_df, rows, run_sql
from tests.leagues import (
    BASE_TIME,
    make_random_league,
    make_record,
    to_record_entry,
    write_league,
    write_table,
)

STREAMING_TABLE_FACTORIES = {
    "stream_record_ingest": lambda league, folder: IngestedDrives(league.spark, folder),
    "stream_personal_bests": lambda league, folder: LiveBests(league.spark, folder),
    "stream_map_leaders": lambda league, folder: LiveLeaders(league.spark, folder),
    "stream_lead_changes": lambda league, folder: LeadChanges(league.spark, folder),
    "stream_campaign_stats": LiveStandings,
    "stream_team_activity": lambda league, folder: TeamActivity(league.roster, folder),
    "stream_play_sessions": lambda league, folder: PlaySessions(league.spark, folder),
    "stream_transfer_debuts": lambda league, folder: TransferDebuts(
        league.table("account_lookups"), folder
    ),
    "stream_daily_closing": lambda league, folder: DailyDriveCounts(
        league.spark, folder
    ),
}
ORDER_DEPENDENT_STREAMS = {"stream_lead_changes", "stream_daily_closing"}


def process_available_input(live_table, input_dir):
    live_table.start(
        *(
            stream_parquet_files(live_table.spark, str(input_dir / table), table)
            for table in live_table.inputs
        )
    ).awaitTermination()


def write_and_process_batch(live_table, input_dir, name, records):
    write_table(input_dir / "race_records" / f"{name}.parquet", "race_records", records)
    process_available_input(live_table, input_dir)


def simulate_mid_batch_failure(live_table, input_dir):
    """Fail the tasks after the batch is planned, since the file sink has no library write call to patch."""
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        live_table.start(
            *(
                make_failing_df(
                    stream_parquet_files(
                        live_table.spark, str(input_dir / table), table
                    )
                )
                for table in live_table.inputs
            )
        ).awaitTermination()
    return 1


def rough_ride(league, name, folder):
    """Process three uneven batches, restarting after each failure. Return the live table and the failure count."""
    tables = make_random_league(seed=1)
    rng = random.Random(name)
    failure_count = 0
    live_table = STREAMING_TABLE_FACTORIES[name](league, str(folder / "live"))
    for table in live_table.inputs:
        rng.shuffle(tables[table])
    if name in ORDER_DEPENDENT_STREAMS:
        tables["race_records"].sort(key=lambda row: row[5])
    for start, end in ((0, 0.55), (0.55, 0.6), (0.6, 1)):
        for table in live_table.inputs:
            row_count = len(tables[table])
            write_table(
                folder / table / f"{start}.parquet",
                table,
                tables[table][int(start * row_count) : int(end * row_count)],
            )
        if start and isinstance(live_table, IngestedDrives):
            failure_count += simulate_mid_batch_failure(live_table, folder)
        while True:
            try:
                process_available_input(live_table, folder)
                break
            except StreamingQueryException as error:
                assert "made-up outage" in str(error)
                failure_count += 1
    return live_table, failure_count


@pytest.fixture(scope="module")
def rough_rides(spark, messy, tmp_path_factory):
    """Run all live tables concurrently, injecting a failure after every write in the second batch."""
    original_write = versioned.VersionedTable._write
    failed_folders = set()

    def write_then_fail(table, df, version, *args):
        original_write(table, df, version, *args)
        if version and table.folder not in failed_folders:
            failed_folders.add(table.folder)
            raise OSError("made-up outage")

    league = League(spark, messy)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(versioned.VersionedTable, "_write", write_then_fail)
        return {
            name: pool.submit(rough_ride, league, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_TABLE_FACTORIES
        }


def test_invalid_input_is_quarantined_exactly_once(rough_rides, messy):
    live_table, _ = rough_rides["stream_record_ingest"].result()
    expected_sql = """-- uses: load_record_responses, response_validation
        SELECT response_id, entry_pos, verdict FROM load_record_responses WHERE verdict <> 'valid'
        UNION ALL
        SELECT response_id, NULL, verdict FROM response_validation WHERE endpoint = 'records' AND verdict <> 'ok'"""
    assert_frame_equal(
        live_table.quarantine().select("response_id", "entry_pos", "verdict"),
        run_sql(messy, expected_sql),
    )


def stop_grow_and_resume(spark, name, folder):
    """Run the query until it fails on partial input, resume it with more data, then run it on the full input."""
    tables = make_random_league(seed=1)
    query = discover_queries()[name]
    for fraction in (0.4, 0.7, 1):
        stream_inputs = {
            table: tables[table][: int(fraction * len(tables[table]))]
            for table in ARRIVAL_TIME_COLUMNS
        }
        data_dir = write_league(folder / "input", **tables | stream_inputs)
        if fraction == 0.4:
            with pytest.raises(OSError, match="made-up outage"):
                query(spark, data_dir, str(folder / "out"))
        else:
            result = query(spark, data_dir, str(folder / "out"))
    return result


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run all streaming queries concurrently, failing each one once after its first batch."""
    original_start = LiveTable.start
    start_counts = Counter()

    def fail_on_second_start(live_table, *streams):
        start_counts[live_table.name] += 1
        if start_counts[live_table.name] == 2:
            raise OSError("made-up outage")
        return original_start(live_table, *streams)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(LiveTable, "start", fail_on_second_start)
        folders = {
            name: tmp_path_factory.mktemp(name)
            for name in reversed(STREAMING_TABLE_FACTORIES)
        }
        return {
            name: pool.submit(stop_grow_and_resume, spark, name, folder)
            for name, folder in folders.items()
        }


def test_backfill_is_idempotent(spark, messy, tmp_path):
    for _ in range(2):
        live_table = backfill(IngestedDrives(spark, str(tmp_path)), messy)
    assert_frame_equal(
        live_table.read(), run_sql(messy, definitions()["stream_record_ingest"])
    )


def test_drives_are_ingested_directly_from_json_files(spark, tmp_path):
    first_entry, second_entry = (
        to_record_entry(make_record("a", account, 5000)) for account in ("p1", "p2")
    )
    live_table = IngestedDrives(spark)
    for name, body in (
        ("one", json.dumps([first_entry])),
        ("two", json.dumps([first_entry, second_entry], indent=1)),
        ("cut", "[{"),
    ):
        (tmp_path / f"{name}.json").write_text(body)
        live_table.start(
            stream_response_files(spark, str(tmp_path), "records")
        ).awaitTermination()
    assert rows(live_table.read(), "account_id") == [("p1",), ("p2",)]
    assert rows(live_table.quarantine(), "verdict", "raw_text") == [("bad_json", "[{")]


def test_late_arriving_drive_merges_two_sessions(spark, tmp_path):
    live_table = PlaySessions(spark)
    half_hour = timedelta(minutes=30)
    write_and_process_batch(
        live_table,
        tmp_path,
        "first",
        [
            make_record("a", "p1", 1, driven=BASE_TIME + steps * half_hour)
            for steps in (0, 2)
        ],
    )
    assert rows(live_table.read(), "drives") == [(1,), (1,)]
    write_and_process_batch(
        live_table,
        tmp_path,
        "late",
        [make_record("b", "p1", 1, driven=BASE_TIME + half_hour)],
    )
    assert rows(live_table.read()) == [
        ("p1", BASE_TIME, BASE_TIME + 2 * half_hour, 3, 2)
    ]


def test_run_spanning_two_batches_emits_one_lead_change(spark, tmp_path):
    live_table = LeadChanges(spark)
    write_and_process_batch(
        live_table, tmp_path, "first", [make_record("a", "p1", 5000)]
    )
    write_and_process_batch(
        live_table, tmp_path, "second", [make_record("a", "p2", 4000)]
    )
    assert rows(live_table.read()) == []
    live_table.close_run()
    live_table.close_run()
    write_and_process_batch(
        live_table,
        tmp_path,
        "third",
        [make_record("a", "p1", 3000, driven=BASE_TIME + timedelta(1))],
    )
    live_table.close_run()
    assert rows(live_table.read(), "best_time", "leader_id", "previous_id") == [
        (3000, "p1", "p2"),
        (4000, "p2", None),
    ]


def test_close_run_failure_does_not_duplicate_lead_changes(spark, tmp_path):
    live_table = LeadChanges(spark)
    write_and_process_batch(
        live_table, tmp_path, "first", [make_record("a", "p1", 5000)]
    )
    with mock.patch.object(
        live_table.leads, "upsert", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        live_table.close_run()
    write_and_process_batch(
        live_table,
        tmp_path,
        "second",
        [make_record("a", "p2", 4000, driven=BASE_TIME + timedelta(1))],
    )
    live_table.close_run()
    assert rows(live_table.read(), "leader_id", "previous_id") == [
        ("p1", None),
        ("p2", "p1"),
    ]


def test_late_data_does_not_change_finalized_daily_counts(spark, tmp_path):
    live_table = DailyDriveCounts(spark)
    write_and_process_batch(
        live_table,
        tmp_path,
        "first",
        [
            make_record("a", "p1", 1),
            make_record("a", "p1", 1, driven=BASE_TIME + timedelta(30)),
        ],
    )
    write_and_process_batch(live_table, tmp_path, "stray", [make_record("a", "p2", 1)])
    assert rows(live_table.read())[0] == (BASE_TIME.date(), 1, 1, 1)
