SELECT list_pos, campaign_id, campaign.campaign_name
FROM club_campaigns
WHERE list_pos = (SELECT min(list_pos) FROM club_campaigns WHERE campaign_id = 3918)
