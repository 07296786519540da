-- uses: map_records
SELECT grain, CASE WHEN grain LIKE '%campaign%' THEN coalesce(campaign, '') END AS campaign,
       CASE WHEN grain LIKE '%team%' THEN team END AS team,
       CASE WHEN grain LIKE '%level%' THEN map_level END AS map_level,
       count(*) AS records, count(DISTINCT player_id) AS players, sum(points)::BIGINT AS points
FROM (
    SELECT *, unnest(['campaign_team_level', 'campaign_team', 'team_level', 'team', 'level', 'total']) AS grain
    FROM map_records
    WHERE team IS NOT NULL
)
GROUP BY 1, 2, 3, 4
