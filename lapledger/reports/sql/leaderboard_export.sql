-- uses: placed_bests
SELECT map_id, account_id, row_number() OVER (ORDER BY map_id, place) AS line_no, record_time, players,
       rank() OVER by_second AS second_rank, greatest(least(players, 3) - rank() OVER by_second + 1, 0) AS points,
       record_time - min(record_time) OVER (PARTITION BY map_id) AS behind_ms
FROM placed_bests
WINDOW by_second AS (PARTITION BY map_id ORDER BY record_time // 1000)
