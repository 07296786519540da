-- uses: campaign_stats
SELECT campaign, team, points FROM campaign_stats
