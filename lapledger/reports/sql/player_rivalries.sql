-- uses: placed_bests
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS maps,
       count(*) FILTER (a.place = 1) AS a_leads, count(*) FILTER (b.place = 1) AS b_leads,
       count(*) FILTER (a.record_time // 1000 = b.record_time // 1000) AS same_second,
       min(abs(a.record_time - b.record_time)) AS closest_gap
FROM placed_bests a JOIN placed_bests b ON a.map_id = b.map_id AND a.account_id < b.account_id
WHERE a.place <= 2 AND b.place <= 2
GROUP BY ALL
HAVING count(*) >= 2
