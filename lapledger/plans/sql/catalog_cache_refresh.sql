-- uses: official_maps
SELECT call_no, call_no IN (1, 3) AS rebuilt, count(map_id) AS row_count,
       count(*) FILTER (source_rank = 1) AS training_rows, count(DISTINCT map_id) AS maps
FROM range(1, 5) calls(call_no) LEFT JOIN official_maps ON source_rank = 0 OR call_no >= 3
GROUP BY call_no
