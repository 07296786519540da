-- uses: map_records
SELECT map_id, greatest(3 - count(*), 0) AS penalty FROM map_records GROUP BY map_id
