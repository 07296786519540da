-- uses: campaign_stats
SELECT campaign, team FROM campaign_stats
