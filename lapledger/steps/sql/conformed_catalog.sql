-- uses: map_catalog
SELECT nullif(campaign, '') AS campaign, nullif(map_name, '') AS map_name, nullif(map_id, '') AS map_id,
       nullif(map_uid, '') AS map_uid, source_rank, campaign_pos, map_pos
FROM map_catalog
