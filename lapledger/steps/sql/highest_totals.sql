-- uses: campaign_totals
SELECT *, row_number() OVER (ORDER BY points DESC, username, campaign) AS place FROM campaign_totals
