-- uses: training_campaign
SELECT campaign, source_rank, list_pos AS campaign_pos, generate_subscripts(playlist, 1) - 1 AS map_pos,
       unnest(playlist).map_uid AS map_uid
FROM (
    SELECT campaign_name AS campaign, 0::BIGINT AS source_rank, list_pos, playlist FROM official_campaigns
    UNION ALL
    SELECT 'Training', 1, list_pos, campaign.playlist FROM club_campaigns SEMI JOIN training_campaign USING (list_pos)
)
