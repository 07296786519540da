-- uses: campaign_stats
SELECT campaign, team, mvp FROM campaign_stats
