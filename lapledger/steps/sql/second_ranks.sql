-- uses: map_records
SELECT DISTINCT map_id, record_time // 1000 AS "second",
       count(*) OVER (PARTITION BY map_id, record_time // 1000) AS tied,
       rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000) AS second_rank
FROM map_records
