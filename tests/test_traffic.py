"""Tests for shuffle size: jobs must not shuffle per-row string IDs or unchanged stored rows."""

import json
import os
import random
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import timedelta
from pathlib import Path

import pytest

from lapledger.league import schemas
from lapledger.league.records import DRIVE_KEY
from lapledger.models.cheating import cheat_risk_scores
from lapledger.models.network import player_prestige
from lapledger.models.pace import skill_difficulty_fit
from lapledger.models.recommendations import recommend_maps
from lapledger.models.similarity import find_similar_accounts
from lapledger.plans import merges
from lapledger.plans.league import League
from lapledger.plans.refresh import refresh
from lapledger.reports.outlook import standings_without_suspects
from lapledger.reports.referees import screening_hit_rates, standings_after_rulings
from lapledger.reports.teams import expand_by_opponent
from lapledger.storage.versioned import KeyedTable
from lapledger.streaming.debuts import prefilter_first_week_drives
from lapledger.streaming.sessions import PlaySessions
from lapledger.streaming.standings import LiveStandings
from tests.compare import rows
from tests.leagues import BASE_TIME, playlist, make_record, write_league

# Synthetic IDs, long enough to dominate the size of any shuffle that includes them.
ID_LENGTH = 2000
ACCOUNTS = [
    random.Random(f"p{number}").randbytes(ID_LENGTH // 2).hex() for number in range(80)
]
MAPS = [
    random.Random(f"m{number}").randbytes(ID_LENGTH // 2).hex() for number in range(120)
]
MAP_ACCOUNT_PAIRS = [
    (map_id, account)
    for account in ACCOUNTS
    for map_id in random.Random(account).sample(MAPS, 60)
]
ID_COLUMN_BYTES = len(MAP_ACCOUNT_PAIRS) * ID_LENGTH


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory):
    return write_league(
        tmp_path_factory.mktemp("long_ids"),
        race_records=[
            make_record(
                *pair,
                30_000 + index * 7919 % 9000,
                driven=BASE_TIME + timedelta(minutes=index),
            )
            for index, pair in enumerate(MAP_ACCOUNT_PAIRS)
        ],
        team_list=[(f"user{n}", f"team{n % 4}") for n in range(len(ACCOUNTS))],
        account_lookups=[
            (
                1,
                BASE_TIME,
                json.dumps({f"user{n}": account for n, account in enumerate(ACCOUNTS)}),
            )
        ],
        official_campaigns=[(0, "Cup", playlist(*(f"u{n}" for n in range(len(MAPS)))))],
        map_details=[(f"u{n}", map_id, f"Cup - {n}") for n, map_id in enumerate(MAPS)],
    )


@pytest.fixture
def shuffling_at_most(spark, configure):
    """Return a context manager that fails if new shuffle files exceed a byte limit. Disables automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = os.environ.get(
        "SPARK_LOCAL_DIRS", spark.conf.get("spark.local.dir")
    ).split(",")

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/*/shuffle_*.data")
        }

    @contextmanager
    def assert_shuffle_limit(max_bytes):
        existing_files = list_shuffle_files()
        bytes_written = 0
        yield
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                bytes_written += file.stat().st_size
        assert bytes_written <= max_bytes

    return assert_shuffle_limit


def test_recommendations_avoid_shuffling_string_ids_per_candidate(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        recommendations = rows(recommend_maps(spark, long_ids), "map_id", "account_id")
    assert len(set(recommendations)) == 10 * len(ACCOUNTS) and {
        map_id for map_id, _ in recommendations
    } <= set(MAPS)


def test_single_bucket_table_is_written_without_shuffle(
    spark, long_ids, tmp_path, shuffling_at_most
):
    table = KeyedTable(spark, str(tmp_path), schemas.DRIVES_SCHEMA, [])
    with shuffling_at_most(0):
        table.replace(League(spark, long_ids).records)
    assert rows(table.read(), "map_id", "account_id") == sorted(MAP_ACCOUNT_PAIRS)


def test_single_record_merge_shuffles_few_stored_bests(
    spark, long_ids, tmp_path, shuffling_at_most
):
    table = merges.open_stored_table(
        spark, str(tmp_path), "personal_bests", lambda: League(spark, long_ids).bests
    )
    with shuffling_at_most(ID_COLUMN_BYTES / 20):
        merges.merge_bests(
            table,
            spark.createDataFrame(
                [(*MAP_ACCOUNT_PAIRS[0], 1, BASE_TIME, 4)],
                schemas.PERSONAL_BESTS_SCHEMA,
            ),
        )
    assert table.read().count() == len(MAP_ACCOUNT_PAIRS)
    assert (
        rows(table.read().where("record_time = 1"), "map_id", "account_id")
        == MAP_ACCOUNT_PAIRS[:1]
    )


def test_account_similarity_avoids_shuffling_a_row_per_pair_and_map(
    spark, shuffling_at_most
):
    shared_map_rows = [
        (map_id, account) for account in ACCOUNTS for map_id in MAPS[:20]
    ]
    with shuffling_at_most(ID_COLUMN_BYTES / 2):
        similar_pairs = rows(
            find_similar_accounts(
                spark.createDataFrame(
                    shared_map_rows, "map_id string, account_id string"
                )
            )
        )
    assert [row[2:] for row in similar_pairs] == [(20, 1.0)] * 5 * len(ACCOUNTS)


def test_refresh_shuffle_is_bounded_by_personal_best_id_size(
    spark, long_ids, tmp_path, shuffling_at_most
):
    with shuffling_at_most(2 * ID_COLUMN_BYTES):
        report = refresh(spark, long_ids, str(tmp_path))
    assert report.succeeded and report.records == len(MAP_ACCOUNT_PAIRS)


def test_rescoring_compares_points_without_shuffling_string_ids(
    spark, long_ids, tmp_path, shuffling_at_most
):
    league = League(spark, long_ids)
    table = merges.open_stored_table(spark, str(tmp_path), "map_records", league.scored)
    changes_df = merges.rescore_maps(
        table, league.records, league.catalog, league.roster
    )
    with shuffling_at_most(ID_COLUMN_BYTES / 4):
        assert rows(changes_df) == []


@pytest.mark.parametrize("maps", [200, 800])
def test_expand_by_opponent_bounds_partition_size_as_map_count_grows(spark, maps):
    map_teams_df = spark.range(maps * 8).selectExpr(
        "id div 8 AS map_id", "string(id % 8) AS team", "id % 5 AS second"
    )
    partition_sizes = Counter(
        rows(
            expand_by_opponent(map_teams_df, per_task=1600).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert (
        partition_sizes.total() == maps * 64
        and max(partition_sizes.values()) < 2 * 1600
    )


def test_drives_outside_transfer_window_are_filtered_before_shuffle(
    spark, long_ids, shuffling_at_most
):
    transfer_rows = [
        (ACCOUNTS[0], BASE_TIME - timedelta(6)),
        *((account, BASE_TIME + timedelta(60)) for account in ACCOUNTS),
    ]
    transfers_df = spark.createDataFrame(
        transfer_rows, "account_id string, edited_at timestamp"
    )
    with shuffling_at_most(ID_COLUMN_BYTES / 10):
        candidate_drives = rows(
            prefilter_first_week_drives(
                transfers_df, League(spark, long_ids).records.select(DRIVE_KEY)
            ),
            "map_id",
            "account_id",
        )
    assert candidate_drives == sorted(
        pair for pair in MAP_ACCOUNT_PAIRS if pair[1] == ACCOUNTS[0]
    )


def test_session_recount_avoids_shuffling_unrelated_drives(
    spark, long_ids, shuffling_at_most
):
    session_row = (ACCOUNTS[0], BASE_TIME, BASE_TIME + timedelta(minutes=59))
    session_df = spark.createDataFrame(
        [session_row], "account_id string, started_at timestamp, ended_at timestamp"
    )
    with shuffling_at_most(ID_COLUMN_BYTES / 10):
        counts_df = PlaySessions._count(
            session_df, League(spark, long_ids).records.select(DRIVE_KEY)
        )
        assert rows(counts_df, "drives", "maps") == [(60, 60)]


def test_cheat_risk_scoring_sorts_drives_without_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        drive_counts = rows(cheat_risk_scores(spark, long_ids), "account_id", "drives")
    assert dict(drive_counts) == Counter(account for _, account in MAP_ACCOUNT_PAIRS)


def test_hit_rates_avoid_shuffling_string_ids_per_drive(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        risk_bands = rows(
            screening_hit_rates(spark, long_ids), "lowest_risk", "accounts"
        )
    assert sum(account_count for _, account_count in risk_bands) == len(ACCOUNTS)


def test_standings_after_rulings_avoid_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        totals = rows(standings_after_rulings(spark, long_ids), "points", "new_points")
    assert len(totals) == 4 and all(
        points == new_points > 0 for points, new_points in totals
    )


def test_live_standings_batch_avoids_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    league = League(spark, long_ids)
    live_table = LiveStandings(league)
    with shuffling_at_most(ID_COLUMN_BYTES):
        live_table.merge(league.table("race_records"), 0)
    assert live_table.read().where("points > 0").count() == 4


def test_standings_without_suspects_avoid_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        totals = rows(
            standings_without_suspects(spark, long_ids), "points", "new_points"
        )
    assert len(totals) == 4 and all(
        points == new_points > 0 for points, new_points in totals
    )


def test_prestige_propagation_avoids_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        prestige_by_account = dict(
            rows(player_prestige(spark, long_ids), "account_id", "prestige")
        )
    assert prestige_by_account.keys() == set(ACCOUNTS) and sum(
        prestige_by_account.values()
    ) == pytest.approx(1)


def test_merge_labels_unchanged_bests_without_shuffling_them(
    spark, long_ids, shuffling_at_most
):
    merged_df = merges.merge_landed_records(spark, long_ids)
    with shuffling_at_most(ID_COLUMN_BYTES / 20):
        assert rows(merged_df, "map_id", "account_id", "outcome") == sorted(
            (*pair, "unchanged") for pair in MAP_ACCOUNT_PAIRS
        )


def test_skill_difficulty_fit_avoids_shuffling_string_ids(
    spark, long_ids, shuffling_at_most
):
    with shuffling_at_most(ID_COLUMN_BYTES):
        personal_best_counts = dict(
            rows(skill_difficulty_fit(spark, long_ids), "entity_id", "bests")
        )
    assert personal_best_counts == Counter(
        entity for pair in MAP_ACCOUNT_PAIRS for entity in pair
    )


def test_published_ids_are_compressed(spark, long_ids, tmp_path):
    assert refresh(spark, long_ids, str(tmp_path)).players == len(ACCOUNTS)
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("tables/player_data/part-*")
    )
    assert 0 < stored_bytes < 0.75 * len(ACCOUNTS) * ID_LENGTH
