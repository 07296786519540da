-- uses: personal_bests, player_data, map_catalog
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY map_id ORDER BY record_time, account_id) AS place,
           rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000) - 1 AS ahead,
           count(*) OVER (PARTITION BY map_id) AS field
    FROM personal_bests
    WHERE account_id IN (SELECT player_id FROM player_data)
)
SELECT map_id, count(place) AS players, max(account_id) FILTER (place = 1) AS leader_id, min(record_time) AS best_time,
       max(account_id) FILTER (place = 2) AS second_id, max(record_time) FILTER (place = 2) - min(record_time) AS gap,
       sum((ahead = 0)::INT) = 1 AS untied, sum(greatest(least(field, 3) - ahead, 0))::BIGINT AS points_awarded
FROM (SELECT DISTINCT map_id FROM map_catalog) LEFT JOIN placed USING (map_id)
GROUP BY map_id
