-- uses: rows_by_map_name
SELECT a.map_name, a.campaign, a.username, a.record_time AS best_time, a.record_medal, a.points,
       b.username AS second_user, b.record_time - a.record_time AS gap, b.position IS NOT NULL AS multi_user,
       a.points > coalesce(b.points, 0) AS untied, points_str
FROM rows_by_map_name a
LEFT JOIN rows_by_map_name b ON b.map_name = a.map_name AND b.position = 2
JOIN (SELECT map_name, string_agg(points, ',' ORDER BY position) AS points_str FROM rows_by_map_name GROUP BY ALL) lists
    ON lists.map_name = a.map_name
WHERE a.position = 1
