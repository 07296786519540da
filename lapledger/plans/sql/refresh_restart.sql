-- uses: refresh_all, earlier_map_records, map_catalog, player_data
WITH july AS (
    SELECT * FROM earlier_map_records WHERE stamp = '2024-07-01-00-00-00'
), leaders AS (
    SELECT * FROM july
    QUALIFY row_number() OVER (PARTITION BY map_name
                               ORDER BY map_id, record_time, player_id, campaign NULLS FIRST, username) = 1
), july_sums(table_name, july_points) AS (
    SELECT 'map_records', sum(points) FROM july
    UNION ALL
    SELECT 'map_stats', sum(points)
    FROM map_catalog c JOIN leaders l ON l.map_name = c.map_name AND l.campaign IS NOT DISTINCT FROM c.campaign
    UNION ALL
    SELECT 'campaign_stats', sum(points)
    FROM july JOIN player_data p USING (username) WHERE campaign <> '' AND p.team IS NOT NULL
), runs AS (
    SELECT *, unnest(range(1, 4)) AS run_no, table_name IN ('map_records', 'map_stats') AS archived
    FROM refresh_all LEFT JOIN july_sums USING (table_name)
    WHERE target = 'table'
)
SELECT run_no, table_name, run_no <> 2 AS succeeded,
       CASE WHEN run_no = 1 AND table_name = 'map_records' THEN (SELECT count(*) FROM july) ELSE row_count END
           AS row_count,
       CASE WHEN run_no = 3 OR (run_no = 2 AND archived) THEN points_sum ELSE coalesce(july_points, 0) END::BIGINT
           AS points_sum,
       CASE WHEN archived THEN (run_no + 1) // 2 ELSE 0 END AS snapshots
FROM runs
