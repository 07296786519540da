-- Every map of a player is scored again without them.
-- uses: map_records
WITH leavers AS (
    SELECT DISTINCT map_id, player_id AS leaver FROM map_records
), rescored AS (
    SELECT leaver, team, points,
           greatest(least(count(*) OVER (PARTITION BY leaver, map_id), 3) + 1
                    - rank() OVER (PARTITION BY leaver, map_id ORDER BY record_time // 1000), 0) AS points_without
    FROM leavers JOIN map_records USING (map_id)
    WHERE player_id <> leaver
)
SELECT team, player_id, own_points, (own_points + coalesce(others_loss, 0))::BIGINT AS team_loss
FROM (SELECT team, player_id, sum(points)::BIGINT AS own_points FROM map_records WHERE team IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT team, leaver AS player_id, sum(points - points_without) AS others_loss FROM rescored GROUP BY ALL
) USING (team, player_id)
