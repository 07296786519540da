-- uses: levelled_catalog
SELECT row_number() OVER (ORDER BY source_rank, campaign_pos, map_pos) AS place, campaign, map_name, map_id, map_level
FROM levelled_catalog
QUALIFY place <= 1000
