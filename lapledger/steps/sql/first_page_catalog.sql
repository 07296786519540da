-- uses: map_catalog
SELECT * FROM map_catalog
WHERE CASE source_rank
          WHEN 0 THEN campaign_pos IN (SELECT list_pos FROM official_campaigns ORDER BY list_pos LIMIT 50)
          WHEN 1 THEN campaign_pos IN (SELECT list_pos FROM club_campaigns ORDER BY list_pos LIMIT 10)
          ELSE map_pos IN (SELECT list_pos FROM favorite_list ORDER BY list_pos LIMIT 1000)
      END
ORDER BY source_rank, campaign_pos, map_pos
LIMIT 1000
