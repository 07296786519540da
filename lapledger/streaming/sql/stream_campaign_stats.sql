-- uses: campaign_stats
SELECT * FROM campaign_stats
