"""Test referee rulings and derived reports against hand-computed results, using synthetic cases."""

from datetime import timedelta

from lapledger.reports.referees import (
    count_convictions_by_risk,
    get_final_rulings,
    apply_rulings_to_bests,
)
from lapledger.sources.schemas import INPUT_SCHEMAS
from tests.compare import rows
from tests.leagues import BASE_TIME

TIMES_SCHEMA = "map_id string, account_id string, record_time bigint"


def test_final_ruling_is_latest_verdict_by_timestamp_then_id(spark):
    next_day = BASE_TIME + timedelta(1)
    appealed = [
        (1, BASE_TIME, "m", "a", 5, "cheated"),
        *[(2, next_day, "m", "a", 5, "clean")] * 2,
    ]
    backdated = [
        (3, next_day, "m", "b", 5, "cheated"),
        (4, BASE_TIME, "m", "b", 5, "clean"),
    ]
    same_timestamp = [
        (5, BASE_TIME, "m", "c", 5, "clean"),
        (6, BASE_TIME, "m", "c", 5, "cheated"),
    ]
    undecided = [
        (7, BASE_TIME, "m", "d", 5, "cheated"),
        (8, next_day, "m", "d", 5, "undecided"),
        (9, next_day, "m", "d", 5, None),
    ]
    incomplete = [
        (10, BASE_TIME, "m", None, 5, "cheated"),
        (11, BASE_TIME, "m", "e", None, "cheated"),
    ]
    verdicts = [*appealed, *backdated, *same_timestamp, *undecided, *incomplete]
    rulings_df = get_final_rulings(
        spark.createDataFrame(verdicts, INPUT_SCHEMAS["referee_verdicts"])
    )
    assert rows(rulings_df, "account_id", "ruling", "verdicts", "overturned") == [
        ("a", "clean", 2, True),
        ("b", "cheated", 2, True),
        ("c", "cheated", 2, True),
        ("d", "cheated", 1, False),
    ]


def test_disqualified_time_falls_back_to_next_best(spark):
    record_rows = [("a", 5), ("a", 5), ("a", 9), ("b", 5), ("c", 5), ("d", 5), ("d", 9)]
    ruling_rows = [
        ("a", 5, "cheated"),
        ("b", 5, "cheated"),
        ("c", 5, "clean"),
        ("d", 9, "cheated"),
    ]
    records_df = spark.createDataFrame(
        [("m", *row) for row in record_rows], TIMES_SCHEMA
    )
    rulings_df = spark.createDataFrame(
        [("m", *row) for row in ruling_rows], f"{TIMES_SCHEMA}, ruling string"
    )
    actual = rows(
        apply_rulings_to_bests(records_df, rulings_df),
        "account_id",
        "record_time",
        "upheld_time",
    )
    assert actual == [("a", 5, 9), ("b", 5, None), ("c", 5, 5), ("d", 5, 5)]


def test_hit_rates_count_only_reviewed_accounts(spark):
    scores_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.5), ("c", 0.6), ("d", 0.0)],
        "account_id string, risk double",
    )
    ruling_rows = [
        ("a", "cheated"),
        ("a", "clean"),
        ("b", "clean"),
        ("unscored", "cheated"),
    ]
    rulings_df = spark.createDataFrame(ruling_rows, "account_id string, ruling string")
    assert rows(count_convictions_by_risk(scores_df, rulings_df, bands=2)) == [
        (0.0, 1, 0, 0, None),
        (0.5, 3, 2, 1, 0.5),
    ]
