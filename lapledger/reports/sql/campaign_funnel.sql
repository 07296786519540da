-- uses: map_records
WITH driven AS (
    SELECT campaign, player_id, list(DISTINCT map_level) AS levels
    FROM map_records
    WHERE campaign <> '' AND map_level BETWEEN 0 AND 4
    GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached) OVER (PARTITION BY campaign ORDER BY map_level), 0) AS kept_share
FROM (
    SELECT campaign, map_level, count(*) FILTER (list_contains(levels, map_level)) AS players,
           count(*) FILTER (list_has_all(levels, range(map_level + 1))) AS reached
    FROM (SELECT *, unnest(range(5)) AS map_level FROM driven)
    GROUP BY ALL
)
