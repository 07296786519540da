"""Small league datasets for tests. All names, IDs and malformed responses are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
PLAYLIST_TYPE = pa.list_(pa.struct({"map_uid": TEXT}))
TABLE_COLUMNS = {
    "race_records": {
        "map_id": TEXT,
        "account_id": TEXT,
        "driven_at": TEXT,
        "record_score": pa.struct({"time_ms": NUMBER}),
        "medal": NUMBER,
        "fetched_at": INSTANT,
    },
    "team_list": {"username": TEXT, "team": TEXT},
    "account_lookups": {"lookup_id": NUMBER, "fetched_at": INSTANT, "body": TEXT},
    "official_campaigns": {
        "list_pos": NUMBER,
        "campaign_name": TEXT,
        "playlist": PLAYLIST_TYPE,
    },
    "club_campaigns": {
        "list_pos": NUMBER,
        "campaign_id": NUMBER,
        "campaign": pa.struct({"campaign_name": TEXT, "playlist": PLAYLIST_TYPE}),
    },
    "map_details": {"map_uid": TEXT, "map_id": TEXT, "map_name": TEXT},
    "favorite_list": {
        "list_pos": NUMBER,
        "map_uid": TEXT,
        "map_id": TEXT,
        "map_name": TEXT,
        "author": TEXT,
    },
    "landed_responses": {
        "response_id": NUMBER,
        "endpoint": TEXT,
        "fetched_at": INSTANT,
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "team_edits": {
        "edit_id": NUMBER,
        "edited_at": INSTANT,
        "edit_kind": TEXT,
        "username": TEXT,
        "team": TEXT,
    },
    "erasure_requests": {
        "request_id": NUMBER,
        "requested_at": INSTANT,
        "account_id": TEXT,
    },
    "referee_verdicts": {
        "verdict_id": NUMBER,
        "decided_at": INSTANT,
        "map_id": TEXT,
        "account_id": TEXT,
        "record_time": NUMBER,
        "verdict": TEXT,
    },
    "map_tags": {"map_id": TEXT, "tag": TEXT},
}
BASE_TIME = datetime(2024, 6, 1, 10, tzinfo=UTC)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(TABLE_COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(row_dicts, pa.schema(TABLE_COLUMNS[table])), path
    )


def write_league(directory: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def make_record(
    map_id, account_id, time_ms, medal=0, driven=BASE_TIME, fetched_at=None
) -> tuple:
    return (
        map_id,
        account_id,
        driven.isoformat(),
        {"time_ms": time_ms},
        medal,
        fetched_at or driven + timedelta(hours=1),
    )


def playlist(*uids) -> list[dict]:
    return [{"map_uid": uid} for uid in uids]


def to_record_entry(row: tuple) -> dict:
    """Convert a `race_records` row to the API response format."""
    map_id, account_id, driven_at, score, medal, _ = row
    api_score = score and {"time": score["time_ms"]}
    return {
        "mapId": map_id,
        "accountId": account_id,
        "timestamp": driven_at,
        "recordScore": api_score,
        "medal": medal,
    }


def make_golden_league() -> dict[str, list[tuple]]:
    """Build a five-player, six-map league to score by hand. Account p9, map m9 and club 7 should be filtered out."""
    players = {"ann": "p1", "bob": "p2", "cy": "p3", "dee": "p4", "eve": "p5"}
    map_names = [
        "Spring - 01",
        "Spring - 06",
        "Spring - 25",
        "Summer - 11",
        "Training - 05",
    ]
    results_by_map = {
        "m1": [
            ("p1", 45100, 4),
            ("p3", 45900, 4),
            ("p2", 46000, 3),
            ("p4", 47500, 2),
            ("p5", 50000, 1),
            ("p9", 9, 4),
        ],
        "m2": [("p2", 30999, 4), ("p4", 31000, 3)],
        "m5": [("p3", 10000, 4), ("p1", 11200, 3), ("p2", 11800, 3), ("p4", 12000, 2)],
        "m6": [("p4", 60500, 0)],
        "m9": [("p1", 1000, 4)],
    }
    return {
        "team_list": [
            ("ann", "red"),
            ("bob", "red"),
            ("cy", "blue"),
            ("dee", "blue"),
            ("eve", "green"),
        ],
        "account_lookups": [(1, BASE_TIME, json.dumps(players))],
        "official_campaigns": [
            (0, "Spring", playlist("u1", "u2", "u3")),
            (1, "Summer", playlist("u4")),
        ],
        "club_campaigns": [
            (0, 7, {"campaign_name": "Other", "playlist": playlist("u1")}),
            (1, 3918, {"campaign_name": "Practice", "playlist": playlist("u5")}),
        ],
        "map_details": [
            (f"u{i}", f"m{i}", name) for i, name in enumerate(map_names, start=1)
        ],
        "favorite_list": [
            (0, "u6", "m6", "Loop", "p1"),
            (1, "u9", "m9", "Stranger", "p9"),
        ],
        "race_records": [
            make_record(map_id, *result)
            for map_id, results in results_by_map.items()
            for result in results
        ],
    }


EDGE_CASE_STRINGS = [
    "NA",
    "null",
    "007",
    " padded ",
    " ",
    'a "quote"',
    '"',
    '""',
    "com,ma",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#hash",
    "tab\t",
    "\ufeffmark",
    "\uffee",
    "🐌",
    "e\u0301",
    "é",
]
ACCOUNTS = [f"p{i}" for i in range(22)] + ["P1", "", "🐌", "\uffee"]
MAPS = [f"m{i}" for i in range(44)]
USERNAMES = [f"user{i}" for i in range(8)] + EDGE_CASE_STRINGS
TEAMS = ["red", "red", "blue", "blue", "Red", "red ", "NA", "a,b", "", None]
MAP_NAMES = [f"Cup - {i:02}" for i in range(0, 28, 2)] + EDGE_CASE_STRINGS[::2]
MAP_NAMES += [
    "Cup - +7",
    "Cup - -7",
    "Cup - 7.0",
    "Cup -  8 ",
    "Cup - 9\n",
    "Cup - ０７",
    "🐌" * 200,
    "x" * 201,
    "",
    None,
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp, usually on or near a half-hour, day, week or month boundary, to exercise edge cases."""
    day = rng.choice(
        [
            (2023, 12, 31),
            (2024, 1, 31),
            (2024, 3, 31),
            (2024, 6, 30),
            (2024, 10, 25),
            (2024, 12, 31),
        ]
    )
    offset = timedelta(
        days=rng.choice([0, 1, 1, 2, 7, 8]), minutes=30 * rng.randint(-2, 2)
    )
    return (
        datetime(*day, tzinfo=UTC)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )


def _random_record(rng: random.Random) -> tuple:
    driven_at = _random_timestamp(rng)
    fetched_at = driven_at.replace(
        hour=0, minute=0, second=0, microsecond=0
    ) + timedelta(rng.choice([0, 1, 1, 7, 8, 40]))
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -300, 1080])))
    map_id = (
        MAPS[0] if rng.random() < 1 / 3 else MAPS[int(len(MAPS) * rng.random() ** 3)]
    )
    time_ms = 1000 * rng.randint(30, 38) + rng.choice([0, 0, 50, 500, 999])
    medal = rng.choice([0, 1, 2, 3, 4, 4, -1, 9])
    row = list(
        make_record(
            map_id,
            rng.choice(ACCOUNTS),
            time_ms,
            medal,
            driven_at.astimezone(tz),
            fetched_at,
        )
    )
    if rng.random() < 0.15:
        invalid_timestamps = [
            "",
            None,
            "2024-02-30T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:00+18:01",
        ]
        invalid_timestamps += [
            "2024-01-01T00:00:00",
            "2024-01-01T00:00:00Z\n",
            "2024-01-01T00:00:00.1234567Z",
        ]
        edge_case_scores = [
            None,
            *({"time_ms": value} for value in (None, 0, -1, 1, 9_000_000)),
        ]
        column_index, values = rng.choice(
            [(1, [None]), (2, invalid_timestamps), (3, edge_case_scores), (4, [None])]
        )
        row[column_index] = rng.choice(values)
    return tuple(row)


def _random_response(rng: random.Random, records: list[tuple]) -> tuple:
    def random_uid():
        return rng.choice([f"u{rng.choice(MAPS[:12])}", "unew", None])

    def make_campaign():
        entries = [
            rng.choice(
                [{"mapUid": random_uid()}, {"mapUid": random_uid()}, {}, None, 5]
            )
            for _ in range(rng.randint(0, 4))
        ]
        return {
            "name": rng.choice(MAP_NAMES),
            "playlist": rng.choice([entries, entries, entries, None, "none"]),
        }

    def make_club_campaign():
        return {
            "campaignId": rng.choice([3918, "7", None]),
            "campaign": make_campaign(),
        }

    def make_record_entry():
        entry = to_record_entry(rng.choice([_random_record(rng), rng.choice(records)]))
        invalid_fields = [
            {"medal": "3"},
            {"medal": 2.0},
            {"medal": True},
            {"recordScore": {"time": 2**63}},
            {"recordScore": 7},
        ]
        return rng.choice(
            [entry] * 12
            + [entry | override for override in invalid_fields]
            + [None, 5, [entry]]
        )

    def make_map_entry():
        return {
            "uid": random_uid(),
            "mapId": rng.choice([*MAPS[:12], None]),
            "name": rng.choice([None, *MAP_NAMES[:3]]),
        }

    endpoint, field, make_entry = rng.choice(
        [
            *[("records", None, make_record_entry)] * 3,
            ("official", "campaignList", make_campaign),
            ("club", "clubCampaignList", make_club_campaign),
            ("details", "mapList", make_map_entry),
            ("favorites", "mapList", make_map_entry),
            ("trophies", "mapList", make_map_entry),
        ]
    )
    entries = [make_entry() for _ in range(rng.randint(0, 8))]
    body = json.dumps(
        {"total": 1, field: entries} if field else entries, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        body[:-1],
        body + "]",
        body + body,
        body.lower(),
        f"[{body}]",
        '{"mapList": {}}',
        "null",
        "",
        " ",
        None,
    ]
    status = rng.choice([200] * 10 + [502, None])
    return (
        endpoint,
        _random_timestamp(rng),
        status,
        rng.choice(malformed_bodies) if rng.random() < 0.3 else body,
    )


def make_random_league(seed: int) -> dict[str, list[tuple]]:
    """Generate a league with ties, duplicates, nulls, edge-case strings and skew (a third of records on one map)."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def random_playlist():
        entries = playlist(
            *(f"u{map_id}" for map_id in rng.choices(MAPS, k=rng.randint(1, 9))),
            "unknown",
            None,
        )
        return rng.choice([rng.sample([*entries, None], len(entries))] * 6 + [[], None])

    def random_lookup_body():
        body = json.dumps(
            {
                name: rng.choice([*ACCOUNTS, None])
                for name in rng.sample([*USERNAMES, ""], 9)
            }
        )
        duplicate_key_body = body[:-1] + ', "user0": "p0", "user0": "p3"}'
        return rng.choice(
            [body] * 12 + [duplicate_key_body, body[:-1], body + "x", "[]", None]
        )

    records = [_random_record(rng) for _ in range(450)]
    refetched = [
        (*row[:4], rng.randint(0, 4), row[5] + timedelta(rng.randint(0, 9)))
        for row in records[:60]
    ]
    campaign_names = [
        "Cup",
        "Cup",
        "cup",
        "Favorites",
        "Training",
        "two\r\nlines",
        "Solo",
        "NA",
        "",
        None,
    ]
    listed_names = [
        *USERNAMES,
        *rng.choices(USERNAMES, k=8),
        " USER1",
        "É",
        "ghost",
        "",
        None,
    ]
    edited_names = [*USERNAMES[:6], "user0", "user0", "ghost", "newcomer", "", None]
    edit_kinds = ["set", "set", "set", "remove", "rename"]
    reviewed_keys = [(*row[:2], (row[3] or {}).get("time_ms")) for row in records[:150]]
    verdicts = ["cheated", "cheated", "clean", "clean", "undecided", None]
    return {
        "race_records": with_duplicates(records) + refetched,
        "team_list": with_duplicates(
            [(name, rng.choice(TEAMS)) for name in listed_names]
        ),
        "account_lookups": [(i, BASE_TIME, random_lookup_body()) for i in range(12)],
        "official_campaigns": [
            (pos, name, random_playlist()) for pos, name in enumerate(campaign_names)
        ],
        "club_campaigns": [
            (9, 3918, {"campaign_name": "Later", "playlist": random_playlist()}),
            (
                2,
                3918,
                {"campaign_name": None, "playlist": playlist("um0", "um1", "um2")},
            ),
            (1, 7, None),
        ],
        "map_details": with_duplicates(
            [(f"u{map_id}", map_id, rng.choice(MAP_NAMES)) for map_id in MAPS[:-3]]
        ),
        "favorite_list": [
            (
                pos,
                f"u{map_id}",
                map_id,
                rng.choice(MAP_NAMES),
                rng.choice([*ACCOUNTS[:9], None]),
            )
            for pos, map_id in enumerate(rng.choices(MAPS, k=16))
        ],
        "landed_responses": [(i, *_random_response(rng, records)) for i in range(90)],
        "team_edits": with_duplicates(
            [
                (
                    i,
                    _random_timestamp(rng),
                    rng.choice(edit_kinds),
                    rng.choice(edited_names),
                    rng.choice(TEAMS),
                )
                for i in range(90)
            ]
        ),
        "erasure_requests": [
            (i, BASE_TIME, account_id)
            for i, account_id in enumerate(["p3", "p3", "p8", "", None, "nobody"])
        ],
        "referee_verdicts": with_duplicates(
            [
                (
                    i,
                    _random_timestamp(rng),
                    *rng.choice(reviewed_keys),
                    rng.choice(verdicts),
                )
                for i in range(300)
            ]
        ),
        "map_tags": with_duplicates(
            [
                (map_id, rng.choice(["ice", "dirt", "Dirt", "", None]))
                for map_id in MAPS[:-5]
            ]
        ),
    }
