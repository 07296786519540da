-- uses: dated_drives, map_catalog, player_data
WITH season AS (
    SELECT make_date(2024, month_no, 1) AS month_start FROM range(1, 13) months(month_no)
), seen AS (
    SELECT month_start, map_id, account_id AS player_id, min(record_time) AS record_time
    FROM dated_drives JOIN season ON drive_month <= month_start
    GROUP BY ALL
), earned AS (
    SELECT month_start, team,
           greatest(least(count(*) OVER (PARTITION BY month_start, map_id), 3) + 1
                    - rank() OVER (PARTITION BY month_start, map_id ORDER BY record_time // 1000), 0) AS points
    FROM seen JOIN map_catalog USING (map_id) JOIN player_data USING (player_id)
    UNION ALL
    SELECT unnest((SELECT list(month_start) FROM season)), team, 0 FROM player_data
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY points DESC) AS team_rank,
       points - lag(points) OVER (PARTITION BY team ORDER BY month_start) AS points_change
FROM (SELECT month_start, team, sum(points)::BIGINT AS points FROM earned WHERE team IS NOT NULL GROUP BY ALL)
