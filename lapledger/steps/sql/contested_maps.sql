-- uses: rows_by_map_name
SELECT map_name, count(*) > 1 AS multi_user FROM rows_by_map_name GROUP BY map_name
