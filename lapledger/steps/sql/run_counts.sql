-- uses: player_data, map_catalog, map_records
SELECT 'player_data' AS table_name, count(*) AS row_count FROM player_data
UNION ALL SELECT 'map_catalog', count(*) FROM map_catalog
UNION ALL SELECT 'map_records', count(*) FROM map_records
