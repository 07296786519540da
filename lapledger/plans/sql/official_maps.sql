WITH campaigns AS (
    SELECT campaign_name, 0::BIGINT AS source_rank, list_pos, playlist FROM official_campaigns
    UNION ALL
    SELECT 'Training', 1, list_pos, campaign.playlist
    FROM club_campaigns
    WHERE list_pos = (SELECT min(list_pos) FROM club_campaigns WHERE campaign_id = 3918)
), entries AS (
    SELECT *, unnest(playlist).map_uid AS map_uid, generate_subscripts(playlist, 1) - 1 AS map_pos FROM campaigns
)
SELECT campaign_name AS campaign, map_name, map_id, map_uid, source_rank, list_pos AS campaign_pos, map_pos
FROM entries JOIN (SELECT DISTINCT * FROM map_details) USING (map_uid)
