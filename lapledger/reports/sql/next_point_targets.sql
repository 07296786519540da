-- uses: map_records
WITH scored AS (
    SELECT *,
           greatest(least(count(*) OVER (PARTITION BY map_id), 3) + 1
                    - rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000), 0) AS points
    FROM (SELECT DISTINCT map_id, player_id, record_time FROM map_records)
), targets AS (
    SELECT a.player_id, a.map_id, a.record_time, a.points, max(b.record_time // 1000 * 1000 + 999) AS target_time
    FROM scored a JOIN scored b ON a.map_id = b.map_id AND b.points > a.points
    GROUP BY ALL
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY record_time - target_time, map_id) AS pick,
       map_id, record_time, points, target_time, record_time - target_time AS needed_ms
FROM targets
QUALIFY pick <= 3
