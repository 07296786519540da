-- uses: rows_by_map_name
SELECT map_name, position, map_id, username, record_time, points FROM rows_by_map_name WHERE position <= 2
