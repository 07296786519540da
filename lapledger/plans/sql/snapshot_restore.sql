-- uses: map_stats
SELECT '2025-01-01-04-00-00' AS stamp, * FROM map_stats
