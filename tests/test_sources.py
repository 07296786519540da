"""Test ingestion of raw files and API responses. The malformed JSON samples are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from lapledger.functions.instants import parse_iso_timestamp
from lapledger.functions.json_text import is_valid_json
from lapledger.plans.league import map_catalog, map_records
from lapledger.plans.loads import (
    load_campaign_responses,
    load_record_responses,
    record_validation,
    response_validation,
)
from lapledger.sources.tables import read_table
from tests.compare import assert_frame_equal, rows, run_sql
from tests.leagues import BASE_TIME, make_golden_league, to_record_entry, write_league


def write_pages(output_dir, *pages):
    output_dir.mkdir(parents=True)
    for page_no, page in enumerate(pages):
        (output_dir / f"page-{page_no}.json").write_text(
            page if isinstance(page, str) else json.dumps(page, indent=2)
        )


@pytest.fixture
def raw_golden(tmp_path):
    """Write the golden league as a CSV file and paginated JSON API responses."""
    league = make_golden_league()

    def make_campaign(name, playlist):
        return {
            "name": name,
            "playlist": [
                {"mapUid": entry["map_uid"], "extra": 1} for entry in playlist
            ],
        }

    def make_map_list(maps):
        return {
            "mapList": [
                dict(zip(("uid", "mapId", "name", "author"), row, strict=False))
                for row in maps
            ]
        }

    records = [to_record_entry(row) for row in league["race_records"]]
    club_campaigns = [
        {"campaignId": campaign_id, "campaign": make_campaign(*campaign.values())}
        for _, campaign_id, campaign in league["club_campaigns"]
    ]
    official_pages = [
        {"campaignList": [make_campaign(*row[1:])]}
        for row in league["official_campaigns"]
    ]
    lines = (f"{name},{team}\r\n" for name, team in league["team_list"])
    (tmp_path / "team_list.csv").write_bytes("".join(lines).encode())
    write_pages(
        tmp_path / "account_lookups.json",
        {"ann": "outdated"},
        league["account_lookups"][0][2],
    )
    write_pages(tmp_path / "race_records.json", records[:5], [], records[5:])
    write_pages(tmp_path / "official_campaigns.json", *official_pages)
    write_pages(tmp_path / "club_campaigns.json", {"clubCampaignList": club_campaigns})
    write_pages(
        tmp_path / "map_details.json",
        make_map_list(league["map_details"]),
        make_map_list(league["map_details"][:2]),
    )
    write_pages(
        tmp_path / "favorite_list.json",
        make_map_list(row[1:] for row in league["favorite_list"]),
    )
    return str(tmp_path)


@pytest.mark.parametrize("query", [map_catalog, map_records])
def test_raw_and_parquet_inputs_produce_same_tables(spark, golden, raw_golden, query):
    assert rows(query(spark, raw_golden)) == rows(query(spark, golden))


def test_team_csv_preserves_quotes_whitespace_and_null_like_strings(spark, tmp_path):
    (tmp_path / "team_list.csv").write_text('NA,null\n"a, ""b""",red \n c\\d,\n')
    assert rows(read_table(spark, str(tmp_path), "team_list")) == [
        (" c\\d", None),
        ("NA", "null"),
        ('a, "b"', "red "),
    ]


def test_read_fails_on_truncated_page(spark, tmp_path):
    write_pages(
        tmp_path / "map_details.json",
        {"mapList": []},
        '{"mapList": [{"uid": "u1", "mapId": "m1"}',
    )
    with pytest.raises(Exception, match="Unreadable page .*page-1.json: bad_json"):
        read_table(spark, str(tmp_path), "map_details").where(
            "map_id IS NOT NULL"
        ).collect()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="team_list.csv"):
        read_table(spark, str(tmp_path), "team_list")


def test_landed_responses_load_from_directory(spark, tmp_path):
    valid_entry = to_record_entry(make_golden_league()["race_records"][0])
    write_pages(
        tmp_path / "landed_responses.json" / "records",
        [valid_entry, valid_entry | {"medal": "gold"}],
        "[{",
    )
    loaded_df = load_record_responses(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert rows(loaded_df, "response_id", "entry_pos", "verdict") == [
        (1, 0, "valid"),
        (1, 1, "missing_medal"),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "landed_records" / "status=quarantined")
    )
    assert rows(quarantined_df, "response_id", "verdict") == [
        (1, "missing_medal"),
        (2, "bad_json"),
    ]
    assert rows(quarantined_df.where("response_id = 2"), "raw_text") == [("[{",)]


def test_valid_records_are_stored_with_typed_columns(spark, messy, tmp_path):
    record_validation(spark, messy, out=str(tmp_path))
    expected = run_sql(messy, "-- uses: valid_records\nSELECT * FROM valid_records")
    accepted_df = spark.read.parquet(
        str(tmp_path / "validated_records" / "status=accepted")
    )
    assert_frame_equal(accepted_df.select(expected.column_names), expected)


def test_failed_responses_are_quarantined_with_their_bodies(spark, messy, tmp_path):
    response_validation(spark, messy, out=str(tmp_path))
    expected_sql = "-- uses: judged_responses\nSELECT response_id, body FROM judged_responses WHERE verdict <> 'ok'"
    quarantined_df = spark.read.parquet(
        str(tmp_path / "judged_responses" / "status=quarantined")
    )
    assert_frame_equal(
        quarantined_df.select("response_id", "body"), run_sql(messy, expected_sql)
    )


def test_is_valid_json_requires_single_well_formed_value(spark):
    valid = [
        "[]",
        " {} \n",
        "null",
        "1e5",
        '"text"',
        '{"a": 1, "a": 2}',
        '[{"a": [null, "]"]}]',
    ]
    invalid = [
        None,
        "",
        " ",
        "[1,]",
        "[1]]",
        "[1] x",
        "1, 2",
        "{}{}",
        "{'a': 1}",
        "[NaN]",
    ]
    invalid += ["[01]", '["a\nb"]', '"open', "[[1]"]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    assert {
        row.text: row.ok
        for row in df.withColumn("ok", is_valid_json(df.text)).collect()
    } == {text: text in valid for text in valid + invalid}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_timestamp_accepts_only_strict_iso_format(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [
        "2024-02-29T12:00:00Z",
        "2024-02-29T17:30:00.000000+05:30",
        "2024-02-28T18:00:00.0-18:00",
    ]
    invalid = [
        "2023-02-29T12:00:00Z",
        "2024-02-29T12:00:60Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T12:00:00+18:01",
    ]
    invalid += [
        "2024-02-29 12:00:00Z",
        "2024-02-29T12:00:00",
        " 2024-02-29T12:00:00Z",
        "2024-02-29T12:00:00Z\n",
    ]
    invalid += [
        "2024-02-29T12:00:00.Z",
        "2024-02-29T12:00:00+0530",
        "２０２４-02-29T12:00:00Z",
        "",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = dict(rows(df.withColumn("instant", parse_iso_timestamp(col("text")))))
    assert parsed == dict.fromkeys(invalid) | dict.fromkeys(
        valid, datetime(2024, 2, 29, 12, tzinfo=UTC)
    )


def test_double_encoded_json_entries_are_not_parsed_as_objects(spark, tmp_path):
    entry = {
        "mapId": "m",
        "accountId": 'p"\\',
        "timestamp": BASE_TIME.isoformat(),
        "recordScore": {"time": 5},
        "medal": 1,
    }
    double_encoded = json.dumps(json.dumps(entry))
    unicode_escaped = double_encoded.replace(r"\"m", r"\u0022m")
    body = f"[{double_encoded}, {json.dumps(entry)}, {unicode_escaped}]"
    campaign = {
        "name": "Cup",
        "playlist": [json.dumps({"mapUid": "u1"}), {"mapUid": "u2"}],
    }
    page = json.dumps({"campaignList": [json.dumps(campaign), campaign]})
    responses = [
        (1, "records", BASE_TIME, 200, body),
        (2, "official", BASE_TIME, 200, page),
    ]
    data_dir = write_league(tmp_path, landed_responses=responses)
    assert rows(
        load_record_responses(spark, data_dir), "entry_pos", "account_id", "verdict"
    ) == [
        (0, None, "missing_id"),
        (1, 'p"\\', "valid"),
        (2, None, "missing_id"),
    ]
    playlists_df = load_campaign_responses(spark, data_dir).where("map_uid IS NOT NULL")
    assert rows(playlists_df, "campaign_pos", "map_pos", "map_uid") == [(1, 1, "u2")]
