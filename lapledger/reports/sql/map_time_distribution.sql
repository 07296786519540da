-- uses: placed_bests
SELECT map_id, players, min(record_time) AS fastest,
       max(record_time) FILTER (place = ceil(players / 4)) AS p25,
       max(record_time) FILTER (place = ceil(players / 2)) AS p50,
       max(record_time) FILTER (place = ceil(3 * players / 4)) AS p75,
       max(record_time) AS slowest, avg(record_time) AS mean_time, count(*) FILTER (tied > 1) AS tied_players
FROM (SELECT *, count(*) OVER (PARTITION BY map_id, record_time // 1000) AS tied FROM placed_bests)
GROUP BY map_id, players
