-- uses: standings_rows, player_data, campaign_totals
SELECT campaign, team, username, points
FROM standings_rows
LEFT JOIN (SELECT * FROM campaign_totals JOIN player_data USING (username)) USING (campaign, team)
