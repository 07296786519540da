-- uses: campaign_stats
SELECT campaign, team, mvp, mvp_points FROM campaign_stats WHERE points > 0
