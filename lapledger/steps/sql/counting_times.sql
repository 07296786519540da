-- uses: map_records
SELECT DISTINCT map_id, player_id AS account_id, record_time FROM map_records
