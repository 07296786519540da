-- uses: placed_bests
SELECT a.map_id, a.account_id AS leader_id, a.record_time AS best_time, b.account_id AS second_id,
       b.record_time - a.record_time AS gap, coalesce(a.record_time // 1000 < b.record_time // 1000, true) AS untied
FROM placed_bests a LEFT JOIN placed_bests b ON b.map_id = a.map_id AND b.place = 2
WHERE a.place = 1
