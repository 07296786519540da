-- uses: training_campaign
SELECT campaign_name AS campaign, 0::BIGINT AS source_rank, list_pos AS campaign_pos FROM official_campaigns
UNION ALL
SELECT 'Training', 1, list_pos FROM training_campaign
