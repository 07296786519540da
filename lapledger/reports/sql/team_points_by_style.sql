-- uses: map_records, player_data
SELECT *, points / sum(points) OVER (PARTITION BY style) AS share
FROM (
    SELECT player_data.team, coalesce(tag, '') AS style, count(DISTINCT map_id) AS maps, sum(points)::BIGINT AS points
    FROM map_records
    JOIN player_data USING (username)
    LEFT JOIN (SELECT DISTINCT map_id, tag FROM map_tags) USING (map_id)
    WHERE campaign <> '' AND points > 0 AND player_data.team IS NOT NULL
    GROUP BY ALL
)
