-- uses: merge_landed_records, map_catalog, player_data, map_records
WITH rescored AS (
    SELECT map_id, player_id, record_time,
           greatest(least(count(*) OVER (PARTITION BY map_id), 3) + 1
                    - rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000), 0) AS points
    FROM merge_landed_records JOIN map_catalog USING (map_id) JOIN player_data ON player_id = account_id
), afterwards AS (
    SELECT map_id, player_id, record_time AS new_time, sum(points)::BIGINT AS new_points FROM rescored GROUP BY ALL
), beforehand AS (
    SELECT map_id, player_id, record_time AS old_time, sum(points)::BIGINT AS old_points FROM map_records GROUP BY ALL
)
SELECT map_id, player_id, old_time, new_time, old_points, new_points
FROM afterwards LEFT JOIN beforehand USING (map_id, player_id)
WHERE old_time IS DISTINCT FROM new_time OR old_points IS DISTINCT FROM new_points
