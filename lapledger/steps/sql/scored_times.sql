-- uses: map_records
SELECT map_id, campaign, username, record_time, points FROM map_records
