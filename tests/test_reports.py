"""Test reports against pure-Python reference implementations on raw, messy league data and against hand-computed results."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import groupby, product
from urllib.parse import quote

import pytest

from lapledger.plans.league import League
from lapledger.plans.next_fetch import (
    NAME_SERVICE_URL,
    batch_requests,
    name_lookup_requests,
)
from lapledger.reports import outlook, progress, teams, transfers, what_if
from lapledger.steps import summaries
from tests.compare import rows
from tests.leagues import (
    EDGE_CASE_STRINGS,
    BASE_TIME,
    make_golden_league,
    make_random_league,
    make_record,
    write_league,
)

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):\d\d|18:00))"
)


def points(time, map_times):
    return max(
        min(len(map_times), 3)
        - sum(other // 1000 < time // 1000 for other in map_times),
        0,
    )


def get_personal_bests(records):
    """Return the (time, timestamp) of each personal best, keyed by (map_id, account_id)."""
    return {
        (map_id, account_id): (time, ts)
        for map_id, account_id, time, ts in sorted(records, reverse=True)
    }


def with_points(entries):
    """Append points to each (map_id, account_id, team, time) entry."""
    return [
        (
            *entry,
            points(entry[3], [other[3] for other in entries if other[0] == entry[0]]),
        )
        for entry in entries
    ]


def team_score(scored_entries, team):
    return sum(row[4] for row in scored_entries if row[2] == team)


@pytest.fixture(scope="module")
def drives():
    """Return the messy league's distinct valid records as (map_id, account_id, time, timestamp) tuples."""
    return {
        (
            map_id,
            account_id,
            score["time_ms"],
            datetime.fromisoformat(raw_ts).astimezone(UTC),
        )
        for map_id, account_id, raw_ts, score, medal, _ in make_random_league(seed=1)[
            "race_records"
        ]
        if None not in (account_id, medal, score) and (score["time_ms"] or 0) > 0
        if TIMESTAMP_PATTERN.fullmatch(raw_ts or "") and "-02-30" not in raw_ts
    }


@pytest.fixture(scope="module")
def members(spark, messy):
    return rows(League(spark, messy).roster, "player_id", "team")


@pytest.fixture(scope="module")
def entries_of(spark, messy, members):
    """Return a function that converts records to one entry per personal best, matching catalog row and roster row."""
    listing_counts = Counter(
        map_id for (map_id,) in rows(League(spark, messy).catalog, "map_id")
    )
    return lambda records: [
        (map_id, account_id, team, time)
        for (map_id, account_id), (time, _) in get_personal_bests(records).items()
        for player_id, team in members * listing_counts[map_id]
        if player_id == account_id
    ]


def test_points_when_driven(spark, messy, drives):
    def get_points_as_of(map_id, time, cutoff):
        map_bests = get_personal_bests(
            [record for record in drives if record[0] == map_id and record[3] <= cutoff]
        )
        return points(time, [best for best, _ in map_bests.values()])

    latest_ts = max(record[3] for record in drives)
    bests = get_personal_bests(drives)
    expected = [
        (
            m,
            account_id,
            ts,
            get_points_as_of(m, time, ts),
            get_points_as_of(m, time, latest_ts),
        )
        for (m, account_id), (time, ts) in bests.items()
    ]
    assert rows(progress.points_when_driven(spark, messy)) == sorted(expected)


def test_marginal_value(spark, messy, drives, entries_of):
    entries = entries_of(drives)
    scored_entries = with_points(entries)
    expected = []
    for team, account_id in {
        (team, account_id) for _, account_id, team, _ in entries if team
    }:
        scored_without_player = with_points(
            [entry for entry in entries if entry[1] != account_id]
        )
        player_points = team_score(
            [row for row in scored_entries if row[1] == account_id], team
        )
        expected.append(
            (
                team,
                account_id,
                player_points,
                team_score(scored_entries, team)
                - team_score(scored_without_player, team),
            )
        )
    assert rows(what_if.player_marginal_value(spark, messy)) == sorted(expected)


def test_standings_history(spark, messy, drives, entries_of, members):
    expected, previous_totals = [], {}
    for month in range(1, 13):
        cutoff = datetime(2024 + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        scored_entries = with_points(
            entries_of([record for record in drives if record[3] < cutoff])
        )
        totals = {team: team_score(scored_entries, team) for _, team in members if team}
        for team, total in totals.items():
            rank = 1 + sum(other > total for other in totals.values())
            expected.append(
                (
                    date(2024, month, 1),
                    team,
                    total,
                    rank,
                    total - previous_totals[team] if previous_totals else None,
                )
            )
        previous_totals = totals
    assert rows(teams.standings_history(spark, messy)) == sorted(expected)


def test_head_to_head(spark, messy, drives, entries_of):
    matchups = defaultdict(list)
    for entry, opponent in product(
        {entry for entry in entries_of(drives) if entry[2]}, repeat=2
    ):
        if entry[0] == opponent[0] and entry[2] != opponent[2]:
            matchups[entry[2], opponent[2]].append(
                (entry[0], opponent[3] // 1000 - entry[3] // 1000)
            )
    expected = []
    for team_pair, results in matchups.items():
        map_ids, margins = zip(*results, strict=True)
        expected.append(
            (
                *team_pair,
                len(set(map_ids)),
                sum(x > 0 for x in margins),
                margins.count(0),
                sum(x < 0 for x in margins),
            )
        )
    assert rows(teams.team_head_to_head(spark, messy)) == sorted(expected)


def test_next_point_targets(spark, messy, drives, entries_of):
    bests = {
        (map_id, account_id, time) for map_id, account_id, _, time in entries_of(drives)
    }
    targets_by_account = defaultdict(list)
    for map_id, account_id, time in bests:
        other_times = [
            other[2] for other in bests if other[0] == map_id and other[1] != account_id
        ]
        current_points = points(time, [time, *other_times])
        if better_times := [
            target
            for target in range(999, time, 1000)
            if points(target, [target, *other_times]) > current_points
        ]:
            targets_by_account[account_id].append(
                (
                    time - better_times[-1],
                    map_id,
                    time,
                    current_points,
                    better_times[-1],
                )
            )
    expected = [
        (account_id, rank, *target, gap_ms)
        for account_id, targets in targets_by_account.items()
        for rank, (gap_ms, *target) in enumerate(sorted(targets)[:3], start=1)
    ]
    assert rows(what_if.next_point_targets(spark, messy)) == sorted(expected)


def test_membership_history(spark, messy):
    league = make_random_league(seed=1)
    history = defaultdict(list)
    for membership in set(filter(all, league["team_list"])):
        history[membership].append([None, None])
    edits = [
        edit
        for edit in set(league["team_edits"])
        if edit[3] and edit[2] in ("set", "remove")
    ]
    for (ts, name), edit_group in groupby(
        sorted(edits, key=lambda e: (e[1], e[3], e[0])), key=lambda e: (e[1], e[3])
    ):
        *_, (_, _, action, _, team) = edit_group
        team = team if action == "set" else None
        current_teams = {
            member_team
            for (member, member_team), intervals in history.items()
            if member == name and intervals[-1][1] is None
        }
        for former_team in current_teams - {team}:
            history[name, former_team][-1][1] = ts
        if team and team not in current_teams:
            history[name, team].append([ts, None])
    expected = [
        (*key, number, *interval)
        for key, intervals in history.items()
        for number, interval in enumerate(intervals, start=1)
    ]
    assert rows(transfers.team_membership_history(spark, messy)) == sorted(expected)


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    """Write a golden league variant with Summer unnamed but played, dee on two teams, an inactive team and team edits."""
    league = make_golden_league()
    league["official_campaigns"][1] = (1, "", league["official_campaigns"][1][2])
    league["race_records"].append(make_record("m4", "p5", 5000))
    league["team_list"].append(("dee", "red"))
    league["team_edits"] = [
        (1, BASE_TIME, "set", "cy", "gold"),
        (2, BASE_TIME + timedelta(1), "remove", "bob", None),
    ]
    return write_league(tmp_path_factory.mktemp("tangled"), **league)


def test_outlook_covers_every_team_and_uses_published_totals_as_baseline(
    spark, tangled
):
    # ann has 5 points, bob 6 and cy 6. dee's two roster rows earn 4 on m2 and 4 on m6; both teams get all 8.
    published = [("blue", 14, 2), ("green", 0, 3), ("red", 19, 1)]
    assert (
        rows(teams.overall_team_table(spark, tangled), "team", "points", "team_rank")
        == published
    )
    unchanged = [(team, total, total, rank, rank) for team, total, rank in published]
    assert rows(outlook.standings_without_suspects(spark, tangled)) == unchanged
    assert rows(outlook.team_rank_odds(spark, tangled), "team", "points") == [
        row[:2] for row in published
    ]
    # With bob removed, both of dee's rows also rank third on m1 and m5.
    assert rows(transfers.standings_after_edits(spark, tangled)) == [
        ("blue", 14, 12, 2, 2),
        ("gold", 0, 6, 3, 3),
        ("green", 0, 0, 3, 4),
        ("red", 19, 17, 1, 1),
    ]


def test_totals_include_participants_with_zero_points(spark, golden):
    spring_df = summaries.campaign_totals(spark, golden).where("campaign = 'Spring'")
    assert rows(spring_df, "username", "points") == [
        ("ann", 3),
        ("bob", 3),
        ("cy", 3),
        ("dee", 1),
        ("eve", 0),
    ]
    last_rows = rows(
        summaries.highest_totals(spark, golden),
        "place",
        "username",
        "campaign",
        "points",
    )[-2:]
    assert last_rows == [(9, "dee", "Training", 0), (10, "eve", "Spring", 0)]


def test_team_totals_and_credits_cover_every_campaign_and_team(spark, golden):
    campaign_filter = "campaign IN ('Summer', 'Training')"
    assert rows(summaries.team_points(spark, golden).where(campaign_filter)) == [
        *[("Summer", team, 0) for team in ("blue", "green", "red")],
        *[("Training", *total) for total in [("blue", 3), ("green", 0), ("red", 4)]],
    ]
    assert rows(summaries.team_credits(spark, golden).where(campaign_filter)) == [
        *[("Summer", team, None, None) for team in ("blue", "green", "red")],
        *[("Training", "blue", *total) for total in [("cy", 3), ("dee", 0)]],
        ("Training", "green", None, None),
        *[("Training", "red", *total) for total in [("ann", 2), ("bob", 2)]],
    ]


def test_summary_flags_are_nullable_booleans(spark, golden):
    flags_df = (
        summaries.summary_numbers(spark, golden)
        .where("campaign = 'Spring'")
        .select("multi_user", "untied")
    )
    assert flags_df.dtypes == [("multi_user", "boolean"), ("untied", "boolean")]
    assert rows(flags_df) == [(None, None), (True, False), (True, True)]


def test_requests_are_batched_by_key_count_and_encoded_length(spark):
    keys = ["a", "b", "c", "d", "x" * 14, "é", "ö", "ü"]
    keys_df = spark.createDataFrame(
        [("names", key) for key in keys], "endpoint string, key string"
    )
    assert rows(
        batch_requests(keys_df, size=4, room=13), "request_no", "key_count", "key_list"
    ) == [
        (None, 1, "x" * 14),
        (1, 4, "a,b,c,d"),
        (2, 2, "%C3%A9,%C3%B6"),
        (3, 1, "%C3%BC"),
    ]
    multibyte_keys_df = spark.range(200).selectExpr(
        "'names' AS endpoint", "concat(repeat('🐌', 8), id) AS key"
    )
    key_counts, key_lists = zip(
        *rows(batch_requests(multibyte_keys_df), "key_count", "key_list"), strict=True
    )
    assert (len(key_counts), sum(key_counts)) == (3, 200) and max(
        map(len, key_lists)
    ) < 7700


def test_name_requests_cover_all_names_within_request_count_and_url_length_limits(
    spark, tmp_path
):
    max_name_length = 7999 - len(NAME_SERVICE_URL) - len("displayName[]=")
    names = {
        *EDGE_CASE_STRINGS,
        "a+b*c~d%7E",
        "k" * max_name_length,
        "k" * (max_name_length + 1),
        *(f"{n}{'é' * (n % 700)}" for n in range(1500)),
    }
    data_dir = write_league(
        tmp_path, team_list=[(name, None) for name in [*names, "NA", "", None]]
    )
    actual = rows(name_lookup_requests(spark, data_dir, str(tmp_path / "out")))
    assert [row[:2] for row in actual] == [
        (name, f"displayName[]={quote(name, safe='')}") for name in sorted(names)
    ]
    assert [row[0] for row in actual if None in row] == ["k" * (max_name_length + 1)]
    params_by_request = defaultdict(list)
    baseline_count = 0
    url_length = 8000
    for _, param, request_no, _ in (row for row in actual if row[2]):
        params_by_request[request_no].append(param)
        url_length += 1 + len(param)
        if url_length >= 8000:
            baseline_count = baseline_count + 1
            url_length = len(NAME_SERVICE_URL + param)
    urls = {
        request_no: NAME_SERVICE_URL + "&".join(params)
        for request_no, params in params_by_request.items()
    }
    assert sorted(urls) == list(range(1, len(urls) + 1)) and len(urls) <= math.ceil(
        1.05 * baseline_count
    )
    assert all(
        length == len(urls[request_no]) < 8000
        for _, _, request_no, length in actual
        if request_no
    )
    assert (
        dict(
            rows(
                spark.read.parquet(f"{tmp_path}/out/name_requests").dropna(),
                "request_no",
                "url",
            )
        )
        == urls
    )
