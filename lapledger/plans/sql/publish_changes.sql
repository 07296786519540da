-- uses: earlier_map_records
WITH totals AS (
    SELECT campaign, username,
           nullif(sum(points) FILTER (stamp = '2024-12-01-00-00-00'), 0)::BIGINT AS old_points,
           nullif(sum(points) FILTER (stamp = '2025-01-02-00-00-00'), 0)::BIGINT AS new_points
    FROM earlier_map_records
    WHERE campaign <> ''
    GROUP BY ALL
)
SELECT campaign, username,
       CASE WHEN old_points IS NULL THEN 'insert' WHEN new_points IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_points, new_points
FROM totals
WHERE old_points IS DISTINCT FROM new_points
