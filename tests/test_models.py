"""Test model fits against brute force on a messy league, and trained models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from lapledger.models import network
from lapledger.models.cheating import cheat_risk_scores
from lapledger.models.recommendations import recommend
from lapledger.models.segments import player_segments
from lapledger.models.similarity import compute_lsh_buckets, find_similar_accounts
from lapledger.models.styles import find_similar_maps, fit_style_vectors
from lapledger.operators import graph
from tests.compare import rows, run_sql
from tests.leagues import BASE_TIME, make_random_league, make_record, write_league

TIMES_SCHEMA = "map_id string, account_id string, record_time bigint"
CUTOFF_SQL = "TIMESTAMPTZ '2024-11-01 00:00:00+00'"
HORIZON_PREDICATE = (
    f"driven_at >= {CUTOFF_SQL} AND driven_at < TIMESTAMPTZ '2024-12-31 00:00:00+00'"
)


def fetch_rows(data_dir, table, columns):
    result = run_sql(data_dir, f"-- uses: {table}\nSELECT {columns} FROM {table}")
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = sum(labels)
    return (ranks[np.array(labels)].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def test_champion_distances_converge_quickly_on_long_leaderboard(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: checkpoints.append(1) or network.checkpoint(df)
    )
    times_df = spark.createDataFrame(
        [("m", f"p{rank:03}", rank + 1) for rank in range(600)], TIMES_SCHEMA
    )
    expected = [
        (f"p{rank:03}", rank, f"p{rank - 1:03}" if rank else None)
        for rank in range(600)
    ]
    assert rows(network.compute_champion_distances(times_df)) == expected
    assert len(checkpoints) < 30


def assert_all_matches_found(actual, visits):
    map_sets = {
        account: set(maps)
        for account, maps in group_by_key(visits).items()
        if len(maps) >= 10
    }
    matches = {
        (a, b): (
            len(map_sets[a] & map_sets[b]),
            len(map_sets[a] & map_sets[b]) / len(map_sets[a] | map_sets[b]),
        )
        for a, b in permutations(map_sets, 2)
        if 5 * len(map_sets[a] & map_sets[b]) >= 3 * len(map_sets[a] | map_sets[b])
    }
    assert matches and len(set(actual)) == len(actual)
    assert all(matches[row[:2]] == row[2:] for row in actual)
    assert Counter(row[0] for row in actual) == {
        a: min(count, 5) for a, count in Counter(a for a, _ in matches).items()
    }


def test_later_passes_find_matches_in_large_lsh_buckets(spark):
    rng = random.Random(3)
    visits = [(f"twin{n}", f"m{track}") for n in range(60) for track in range(12)]
    visits += [
        (f"p{n}", f"m{track}")
        for n in range(60)
        for track in rng.sample(range(20), rng.randint(9, 13))
    ]
    visits_df = spark.createDataFrame(visits, "account_id string, map_id string")
    assert_all_matches_found(
        rows(find_similar_accounts(visits_df, first_wave=2)), visits
    )


def test_shared_popular_maps_produce_few_candidate_pairs(spark):
    rng, num_accounts = random.Random(4), 1500
    visits = [
        (f"p{n}", f"m{track}")
        for n in range(num_accounts)
        for track in rng.sample(range(50), 12)
    ]
    buckets_df = compute_lsh_buckets(
        spark.createDataFrame(visits, "account_id string, map_id string")
    )
    # About 98% of account pairs share at least one map.
    assert buckets_df.selectExpr("sum(count - 1)").first()[0] < 0.015 * num_accounts**2


def test_oldest_maps_in_history_influence_recommendations(spark):
    histories = {
        f"{group}-{n}": [f"{group}{track}" for track in range(4)]
        for group in "cfg"
        for n in range(12)
    }
    recent_maps = histories["c-0"]
    histories |= {
        "once-f": ["f0", "f1", *recent_maps],
        "once-g": ["g0", "g1", *recent_maps],
    }
    visits = [
        (account, track, BASE_TIME + timedelta(day))
        for account, maps in histories.items()
        for day, track in enumerate(maps)
    ]
    visits = spark.createDataFrame(
        visits, "account_id string, map_id string, first_driven timestamp"
    )
    recommendations_df = recommend(
        visits, visits.where("account_id LIKE 'once%'"), picks=2
    )
    assert rows(recommendations_df, "account_id", "map_id") == [
        (f"once-{group}", f"{group}{track}") for group in "fg" for track in (2, 3)
    ]


@pytest.mark.parametrize("accounts", [1, 2])
def test_fewer_accounts_than_segments(spark, tmp_path, accounts):
    data_dir = write_league(
        tmp_path,
        race_records=[
            make_record("m", f"p{n}", 1000, medal=n) for n in range(accounts)
        ],
    )
    assert rows(player_segments(spark, data_dir), "segment") == [
        (segment + 1,) for segment in range(accounts)
    ]


def test_style_vectors_separate_two_synthetic_styles(spark):
    rng, times = random.Random(5), []
    for account in range(150):
        pace = rng.uniform(0.9, 1.1)
        style_bias = rng.choice([-0.04, 0.04])
        for track in rng.sample(range(40), 14):
            style_effect = style_bias if track % 2 else -style_bias
            times.append(
                (
                    f"m{track}",
                    f"p{account}",
                    int((20 + track) * 1000 * pace * rng.gauss(1 + style_effect, 0.01)),
                )
            )
    style_vectors = fit_style_vectors(
        spark.createDataFrame([*times, ("lonely", "p0", 10**12)], TIMES_SCHEMA)
    )
    for track in (0, 1):
        assert {
            int(map_id[1:]) % 2
            for (map_id,) in rows(
                find_similar_maps(style_vectors, f"m{track}", 15), "map_id"
            )
        } == {track}


def test_injected_cheaters_get_highest_risk(spark, tmp_path):
    rng, records = random.Random(9), []
    for account in [
        *(f"p{n}" for n in range(40)),
        "champion",
        "speeder",
        "jumper",
        "bot",
    ]:
        pace = {"champion": 0.88, "speeder": 0.5}.get(account, rng.uniform(0.95, 1.15))
        for track in range(12):
            driven_at = BASE_TIME + track * (
                timedelta(seconds=2) if account == "bot" else timedelta(minutes=5)
            )
            time = int(40_000 * pace * rng.gauss(1, 0.02))
            time_ratio = 0.76 / pace if account == "jumper" and track < 6 else 0.98
            records.append(make_record(f"m{track}", account, time, driven=driven_at))
            records.append(
                make_record(
                    f"m{track}",
                    account,
                    int(time * time_ratio),
                    driven=driven_at + timedelta(1),
                )
            )
    records += [
        records[0],
        make_record("lonely", "newcomer", 1),
        make_record("m0", None, 1),
    ]
    risk_df = cheat_risk_scores(spark, write_league(tmp_path, race_records=records))
    assert risk_df.count() == 45
    assert rows(risk_df.where("risk > 0.5"), "account_id", "main_signal") == [
        ("bot", "overlaps"),
        ("jumper", "sudden_gains"),
        ("speeder", "fast_times"),
    ]
    assert (
        rows(
            risk_df.where("account_id IN ('champion', 'newcomer')"),
            "risk",
            "main_signal",
        )
        == [(0.0, None)] * 2
    )


def test_cheater_on_maps_with_two_to_four_players_gets_highest_risk(spark, tmp_path):
    rng, records = random.Random(2), []
    for track in range(120):
        driven_at = BASE_TIME + timedelta(hours=track)
        rivals = rng.sample(range(40), 1 + track % 3)
        records += [
            make_record(
                f"m{track}", f"p{rival}", rng.randint(38_000, 46_000), driven=driven_at
            )
            for rival in rivals
        ]
        extra_entry = (
            ("cheat", 1) if track < 15 else ("honest", rng.randint(36_000, 40_000))
        )
        records.append(make_record(f"m{track}", *extra_entry, driven=driven_at))
    risk_df = cheat_risk_scores(spark, write_league(tmp_path, race_records=records))
    *others, highest = rows(risk_df, "risk", "account_id")
    assert highest[1] == "cheat" and highest[0] > 0.5 > others[-1][0]
