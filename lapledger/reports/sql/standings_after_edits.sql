-- uses: merge_team_edits, resolved_names, official_maps, personal_bests, overall_team_table
WITH new_roster AS (
    SELECT username, player_id, team FROM merge_team_edits JOIN resolved_names USING (username)
), new_catalog AS (
    SELECT campaign, map_id FROM official_maps
    UNION ALL SELECT 'Favorites', map_id FROM favorite_list JOIN new_roster ON author = player_id
), rescored AS (
    SELECT campaign, username,
           greatest(least(count(*) OVER (PARTITION BY map_id), 3) + 1
                    - rank() OVER (PARTITION BY map_id ORDER BY record_time // 1000), 0) AS new_points
    FROM personal_bests JOIN new_catalog USING (map_id) JOIN new_roster ON player_id = account_id
), earned AS (
    SELECT team, 0 AS points, new_points FROM rescored JOIN new_roster USING (username) WHERE campaign <> ''
    UNION ALL SELECT team, points, 0 FROM overall_team_table
    UNION ALL SELECT team, 0, 0 FROM new_roster
)
SELECT *, rank() OVER (ORDER BY points DESC) AS team_rank, rank() OVER (ORDER BY new_points DESC) AS new_rank
FROM (
    SELECT team, sum(points)::BIGINT AS points, sum(new_points)::BIGINT AS new_points
    FROM earned
    WHERE team IS NOT NULL
    GROUP BY team
)
