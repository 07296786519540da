-- A slow newcomer is added to every map, and the maps are scored again.
-- uses: map_records, map_catalog
WITH rescored AS (
    SELECT map_id, newcomer,
           count(*) FILTER (NOT newcomer) OVER per_map // count(*) FILTER (newcomer) OVER per_map AS entries,
           least(count(*) OVER per_map, 3) + 1 - rank() OVER (per_map ORDER BY newcomer) AS sure_points
    FROM (SELECT map_id, false AS newcomer FROM map_records UNION ALL SELECT map_id, true FROM map_catalog)
    WINDOW per_map AS (PARTITION BY map_id)
)
SELECT DISTINCT campaign, map_id, entries, sure_points
FROM rescored JOIN map_catalog USING (map_id)
WHERE newcomer AND sure_points > 0 AND campaign <> ''
