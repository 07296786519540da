-- uses: referee_rulings, valid_records, map_catalog, player_data, overall_team_table
WITH upheld AS (
    SELECT map_id, account_id AS player_id, min(record_time) AS record_time
    FROM valid_records
    ANTI JOIN (SELECT * FROM referee_rulings WHERE ruling = 'cheated') USING (map_id, account_id, record_time)
    GROUP BY ALL
), rescored AS (
    SELECT campaign, username,
           greatest(least(count(*) OVER (PARTITION BY map_id), 3) + 1
                    - rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000), 0) AS new_points
    FROM upheld JOIN map_catalog USING (map_id) JOIN player_data USING (player_id)
), earned AS (
    SELECT team, 0 AS points, new_points FROM rescored JOIN player_data USING (username) WHERE campaign <> ''
    UNION ALL SELECT team, points, 0 FROM overall_team_table
)
SELECT *, rank() OVER (ORDER BY points DESC) AS team_rank, rank() OVER (ORDER BY new_points DESC) AS new_rank
FROM (
    SELECT team, sum(points)::BIGINT AS points, sum(new_points)::BIGINT AS new_points
    FROM earned
    WHERE team IS NOT NULL
    GROUP BY team
)
