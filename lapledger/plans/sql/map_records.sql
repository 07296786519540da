-- Three points, less one for each row in a faster second, less one for each row that the map lacks of three.
-- uses: personal_bests, levelled_catalog, player_data
SELECT map_id, map_level, map_name, player_id, username, team, driven_at AS "timestamp", record_time, record_medal,
       campaign, greatest(3 - count(*) OVER faster - greatest(3 - count(*) OVER (PARTITION BY map_id), 0), 0) AS points
FROM personal_bests JOIN levelled_catalog USING (map_id) JOIN player_data ON player_id = account_id
WINDOW faster AS (PARTITION BY map_id ORDER BY record_time // 1000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
