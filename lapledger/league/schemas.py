"""Schemas of the stored and published league tables."""

ROSTER_SCHEMA = "username string, player_id string, team string"
CATALOG_SCHEMA = (
    "campaign string, map_name string, map_id string, map_uid string, "
    "source_rank bigint, campaign_pos bigint, map_pos bigint"
)
DRIVES_SCHEMA = (
    "map_id string, account_id string, driven_at timestamp, record_time bigint"
)
PERSONAL_BESTS_SCHEMA = "map_id string, account_id string, record_time bigint, driven_at timestamp, record_medal bigint"
MAP_RECORDS_SCHEMA = (
    "map_id string, map_level bigint, map_name string, player_id string, username string, team string, "
    "timestamp timestamp, record_time bigint, record_medal bigint, campaign string, points bigint"
)
MAP_STATS_SCHEMA = (
    "map_name string, campaign string, username string, best_time bigint, record_medal bigint, points bigint, "
    "second_user string, gap bigint, multi_user boolean, untied boolean, points_str string"
)
CAMPAIGN_STATS_SCHEMA = (
    "campaign string, team string, points bigint, mvp string, mvp_points bigint"
)
