-- uses: player_data, campaign_totals
SELECT username, player_id, team, coalesce(sum(points), 0)::BIGINT AS points
FROM player_data LEFT JOIN campaign_totals USING (username)
GROUP BY username, player_id, team
