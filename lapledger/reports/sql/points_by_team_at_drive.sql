-- uses: map_records, team_membership_history
SELECT campaign, coalesce(team, '') AS team, count(*) AS records, sum(points)::BIGINT AS points,
       count(DISTINCT r.username) AS players
FROM (SELECT DISTINCT campaign, map_id, username, "timestamp" AS driven_at, points FROM map_records) r
LEFT JOIN team_membership_history s
    ON s.username = r.username
    AND driven_at >= coalesce(valid_from, '-infinity') AND driven_at < coalesce(valid_to, 'infinity')
WHERE campaign <> ''
GROUP BY 1, 2
