-- uses: map_catalog, played_summaries
SELECT c.map_name, c.campaign, s.* EXCLUDE (map_name, campaign)
FROM map_catalog c
LEFT JOIN played_summaries s ON s.map_name = c.map_name AND s.campaign IS NOT DISTINCT FROM c.campaign
