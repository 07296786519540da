"""Test the league rules against hand-computed cases and a brute-force scorer."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapledger.functions.text import map_level
from lapledger.league import schemas
from lapledger.league.roster import build_roster
from lapledger.league.scoring import PointsRule, score_entries, score_league
from lapledger.league.standings import compute_campaign_standings
from lapledger.league.summaries import summarize_catalog
from lapledger.plans.league import League, campaign_stats, map_records, map_stats
from lapledger.sources.schemas import INPUT_SCHEMAS
from tests.compare import rows
from tests.leagues import BASE_TIME, make_golden_league, write_league

LISTING_SCHEMA = "campaign string, map_name string, map_id string"


def scored(spark, times, listings, members):
    """Score (map, account, time) rows and return the scored, catalog and roster DataFrames."""
    bests_df = spark.createDataFrame(
        [(*row, BASE_TIME, 0) for row in times], schemas.PERSONAL_BESTS_SCHEMA
    )
    catalog_df = spark.createDataFrame(listings, LISTING_SCHEMA)
    roster_df = spark.createDataFrame(members, schemas.ROSTER_SCHEMA)
    return score_league(bests_df, catalog_df, roster_df), catalog_df, roster_df


def test_golden_league_points_and_levels(spark, golden):
    assert rows(
        map_records(spark, golden), "map_id", "map_level", "username", "points"
    ) == [
        *[
            ("m1", 0, *score)
            for score in [("ann", 3), ("bob", 1), ("cy", 3), ("dee", 0), ("eve", 0)]
        ],
        *[("m2", 1, *score) for score in [("bob", 2), ("dee", 1)]],
        *[
            ("m5", 0, *score)
            for score in [("ann", 2), ("bob", 2), ("cy", 3), ("dee", 0)]
        ],
        ("m6", -1, "dee", 1),
    ]


def test_golden_league_map_summary(spark, golden):
    assert rows(map_stats(spark, golden)) == [
        ("Loop", "Favorites", "dee", 60500, 0, 1, "", None, False, True, "1"),
        (
            "Spring - 01",
            "Spring",
            "ann",
            45100,
            4,
            3,
            "cy",
            800,
            True,
            False,
            "3,3,1,0,0",
        ),
        ("Spring - 06", "Spring", "bob", 30999, 4, 2, "dee", 1, True, True, "2,1"),
        ("Spring - 25", "Spring", "", None, None, None, "", None, None, None, ""),
        ("Summer - 11", "Summer", "", None, None, None, "", None, None, None, ""),
        (
            "Training - 05",
            "Training",
            "cy",
            10000,
            4,
            3,
            "ann",
            1200,
            True,
            True,
            "3,2,2,0",
        ),
    ]


def test_golden_league_standings(spark, golden):
    standings = rows(campaign_stats(spark, golden))
    assert [row for row in standings if row[2]] == [
        ("Favorites", "blue", 1, "dee", 1),
        ("Spring", "blue", 4, "cy", 3),
        ("Spring", "red", 6, "ann", 3),
        ("Training", "blue", 3, "cy", 3),
        ("Training", "red", 4, "ann", 2),
    ]
    assert [row[2:] for row in standings if not row[2]] == [(0, "", 0)] * 7


@pytest.mark.parametrize(
    ("options", "campaigns"),
    [
        ({"max_maps": 5}, {"Spring", "Summer", "Training"}),
        ({"max_maps": 4}, {"Spring", "Summer"}),
        ({"training": False}, {"Spring", "Summer", "Favorites"}),
        ({"favorites": False}, {"Spring", "Summer", "Training"}),
        (
            {"list_limits": {"official_campaigns": 1, "club_campaigns": 1}},
            {"Spring", "Favorites"},
        ),
    ],
)
def test_catalog_options(spark, golden, options, campaigns):
    assert {
        name for (name,) in rows(League(spark, golden, **options).catalog, "campaign")
    } == campaigns


def test_league_without_records_retains_maps_and_teams(spark, tmp_path):
    data_dir = write_league(tmp_path, **make_golden_league() | {"race_records": []})
    assert map_records(spark, data_dir).isEmpty()
    assert rows(map_stats(spark, data_dir), "username", "best_time") == [("", None)] * 6
    assert rows(campaign_stats(spark, data_dir), "points", "mvp") == [(0, "")] * 12


def test_times_in_same_whole_second_tie(spark):
    cases = {
        "a": ([5000], "1", None, True),
        "b": ([5000, 5999], "2,2", 999, False),
        "c": ([5999, 6000], "2,1", 1, True),
        "d": ([5000, 5000, 7000], "3,3,1", 0, False),
        "e": ([5000, 6000, 7000, 7999, 8000], "3,2,1,1,0", 1000, True),
        "f": ([5000, 5100, 5200, 5300, 6000], "3,3,3,3,0", 100, False),
    }
    times = [
        (name, f"p{i}", time)
        for name, case in cases.items()
        for i, time in enumerate(case[0])
    ]
    members = [(f"user{i}", f"p{i}", "red") for i in range(5)]
    scored_df, catalog_df, _ = scored(
        spark, times, [("Cup", name, name) for name in cases], members
    )
    summary_df = summarize_catalog(scored_df, catalog_df)
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert rows(summary_df, "map_name", "points_str", "gap", "untied") == expected


def test_summary_merges_maps_with_same_name(spark):
    times = [("a", "p1", 50000), ("b", "p2", 40000), ("b", "p3", 41000)]
    members = [("ann", "p1", "red"), ("bob", "p2", "red"), ("cy", "p3", "red")]
    scored_df, catalog_df, _ = scored(
        spark, times, [("X", "Dup", "a"), ("Y", "Dup", "b")], members
    )
    assert rows(
        summarize_catalog(scored_df, catalog_df),
        "campaign",
        "username",
        "second_user",
        "gap",
        "points_str",
    ) == [
        ("X", "ann", "bob", -10000, "1,2,1"),
        ("Y", "", "", None, ""),
    ]


def test_map_listed_twice_doubles_entry_count(spark):
    scored_df, _, _ = scored(
        spark,
        [("a", "p1", 5000)],
        [("X", "A", "a"), ("Y", "A", "a")],
        [("ann", "p1", "red")],
    )
    assert rows(scored_df, "campaign", "points") == [("X", 2), ("Y", 2)]


def test_player_without_team_scores_but_is_excluded_from_standings(spark):
    members = [("ann", "p1", None), ("bob", "p2", "red")]
    tables = scored(
        spark, [("a", "p1", 5000), ("a", "p2", 6000)], [("X", "A", "a")], members
    )
    assert rows(compute_campaign_standings(*tables)) == [("X", "red", 1, "bob", 1)]


def test_roster_joins_teams_by_name_using_latest_lookup(spark):
    team_list_df = spark.createDataFrame(
        [("ann", "red"), ("bob", "blue"), ("cy", "")], INPUT_SCHEMAS["team_list"]
    )
    bodies = [
        '{"cy": "old", "\\u0061nn": "p1"}',
        '{"cy": "p3", "ann": null}',
        '{"bob": "p2", "ann": "cut',
    ]
    responses = [(i, BASE_TIME, body) for i, body in enumerate(bodies)]
    lookups_df = spark.createDataFrame(responses, INPUT_SCHEMAS["account_lookups"])
    assert rows(build_roster(team_list_df, lookups_df)) == [
        ("ann", "p1", "red"),
        ("cy", "p3", None),
    ]


def test_parses_level_from_map_name(spark):
    names_by_level = {
        0: ["A - 01", "A - 05"],
        1: ["A - 06", "A - +7", "A - 07 - B", "A -  7 "],
        4: ["A - 25"],
        5: ["A - 26"],
        199999999999999999: ["A - " + "9" * 18],
        -2: ["A - -7"],
        -1: [
            "A - 00",
            "Loop",
            "A-07",
            "A - x",
            "A - 7.0",
            "A - B - 07",
            "A - 1_0",
            "A - " + "9" * 19,
            "",
            None,
        ],
    }
    cases = [(name, level) for level, names in names_by_level.items() for name in names]
    cases_df = spark.createDataFrame(cases, "map_name string, expected bigint")
    assert rows(cases_df.where(~map_level().eqNullSafe(cases_df.expected))) == []


def test_points_rule_rejects_zero_podium_size():
    with pytest.raises(ValueError):
        PointsRule(podium=0)


@given(
    times=st.lists(
        st.tuples(st.sampled_from("abcdef"), st.integers(1, 5000)),
        min_size=12,
        max_size=40,
    ),
    listed_maps=st.lists(st.sampled_from("abcdeg"), min_size=4, max_size=9),
    rule=st.builds(PointsRule, st.integers(1, 6), st.sampled_from([1, 250, 1000])),
)
def test_points_match_brute_force(spark, times, listed_maps, rule):
    joined_entries = [
        (map_id, time)
        for map_id, time in times
        for listing in listed_maps
        if listing == map_id
    ]
    expected = []
    for map_id, time in joined_entries:
        map_times = [
            other_time
            for other_map, other_time in joined_entries
            if other_map == map_id
        ]
        num_faster = sum(
            other_time // rule.tie_ms < time // rule.tie_ms for other_time in map_times
        )
        expected.append(
            (map_id, time, max(min(len(map_times), rule.podium) - num_faster, 0))
        )
    entries_df = spark.createDataFrame(times, "map_id string, record_time bigint")
    catalog_df = spark.createDataFrame(
        [("Cup", map_id, map_id) for map_id in listed_maps], LISTING_SCHEMA
    )
    assert rows(
        score_entries(entries_df, catalog_df, rule), "map_id", "record_time", "points"
    ) == sorted(expected)
