-- uses: map_records, map_stats, campaign_stats, player_data
WITH measured AS (
    SELECT 'map_records' AS table_name, count(*) AS row_count, coalesce(sum(points), 0)::BIGINT AS points_sum
    FROM map_records
    UNION ALL SELECT 'map_stats', count(*), coalesce(sum(points), 0)::BIGINT FROM map_stats
    UNION ALL SELECT 'campaign_stats', count(*), coalesce(sum(points), 0)::BIGINT FROM campaign_stats
    UNION ALL SELECT 'player_data', count(*), 0 FROM player_data
)
SELECT 'table' AS target, table_name, NULL::VARCHAR AS stamp, row_count, points_sum FROM measured
UNION ALL
SELECT 'snapshot', table_name, '2025-01-01-04-00-00', row_count, points_sum
FROM measured
WHERE table_name IN ('map_records', 'map_stats')
