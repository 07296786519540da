"""Explicit schemas for the raw inputs. Skipping schema inference supports empty inputs and avoids an extra scan."""

PLAYLIST_SCHEMA = "array<struct<map_uid: string>>"

INPUT_SCHEMAS = {
    "race_records": (
        "map_id string, account_id string, driven_at string, record_score struct<time_ms: bigint>, medal bigint, "
        "fetched_at timestamp"
    ),
    "team_list": "username string, team string",
    "account_lookups": "lookup_id bigint, fetched_at timestamp, body string",
    "official_campaigns": f"list_pos bigint, campaign_name string, playlist {PLAYLIST_SCHEMA}",
    "club_campaigns": (
        f"list_pos bigint, campaign_id bigint, campaign struct<campaign_name: string, playlist: {PLAYLIST_SCHEMA}>"
    ),
    "map_details": "map_uid string, map_id string, map_name string",
    "favorite_list": "list_pos bigint, map_uid string, map_id string, map_name string, author string",
    "landed_responses": "response_id bigint, endpoint string, fetched_at timestamp, http_status int, body string",
    "team_edits": "edit_id bigint, edited_at timestamp, edit_kind string, username string, team string",
    "erasure_requests": "request_id bigint, requested_at timestamp, account_id string",
    "referee_verdicts": (
        "verdict_id bigint, decided_at timestamp, map_id string, account_id string, record_time bigint, verdict string"
    ),
    "map_tags": "map_id string, tag string",
}

# The response field that contains each endpoint's list of entries. A records response is a top-level array.
LIST_FIELDS = {
    "records": None,
    "official": "campaignList",
    "club": "clubCampaignList",
    "details": "mapList",
    "favorites": "mapList",
}

# Schema of a single list entry for each endpoint, using the API's field names.
CAMPAIGN_ENTRY_SCHEMA = "struct<name: string, playlist: array<string>>"
PLAYLIST_ENTRY_SCHEMA = "struct<mapUid: string>"
MAP_ENTRY_SCHEMA = "struct<uid: string, mapId: string, name: string, author: string>"
ENTRY_SCHEMAS = {
    "records": (
        "struct<mapId: string, accountId: string, timestamp: string, recordScore: struct<time: bigint>, medal: bigint>"
    ),
    "official": CAMPAIGN_ENTRY_SCHEMA,
    "club": f"struct<campaignId: bigint, campaign: {CAMPAIGN_ENTRY_SCHEMA}>",
    "details": MAP_ENTRY_SCHEMA,
    "favorites": MAP_ENTRY_SCHEMA,
}
