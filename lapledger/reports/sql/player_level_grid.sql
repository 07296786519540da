-- uses: player_data, levelled_catalog, map_records
WITH grid AS (
    SELECT DISTINCT username, unnest((SELECT list(DISTINCT map_level) FROM levelled_catalog)) AS map_level
    FROM player_data
)
SELECT username, map_level, coalesce(sum(points), 0)::BIGINT AS points, count(DISTINCT map_id) AS played,
       maps - count(DISTINCT map_id) AS unplayed
FROM grid
JOIN (SELECT map_level, count(DISTINCT map_id) AS maps FROM levelled_catalog GROUP BY ALL) USING (map_level)
LEFT JOIN map_records USING (username, map_level)
GROUP BY username, map_level, maps
