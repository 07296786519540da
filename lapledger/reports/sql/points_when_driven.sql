-- uses: personal_bests, drive_history
SELECT b.map_id, b.account_id, b.driven_at,
       greatest(least(count(DISTINCT d.account_id) FILTER (d.driven_at <= b.driven_at), 3)
                - count(DISTINCT d.account_id)
                      FILTER (d.driven_at <= b.driven_at AND d.record_time // 1000 < b.record_time // 1000),
                0) AS points_then,
       greatest(least(count(DISTINCT d.account_id), 3)
                - count(DISTINCT d.account_id) FILTER (d.record_time // 1000 < b.record_time // 1000), 0) AS points_now
FROM personal_bests b JOIN drive_history d ON d.map_id = b.map_id
GROUP BY ALL
