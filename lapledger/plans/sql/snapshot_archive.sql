-- uses: earlier_map_records, map_catalog
WITH leaders AS (
    SELECT stamp, map_name, campaign, points > lead(points, 1, 0) OVER finishing AS untied
    FROM earlier_map_records
    WINDOW finishing AS (PARTITION BY stamp, map_name
                         ORDER BY map_id, record_time, player_id, campaign NULLS FIRST, username)
    QUALIFY row_number() OVER finishing = 1
), listed AS (
    SELECT map_name, campaign,
           unnest(['2024-04-01-00-00-00', '2024-07-01-00-00-00', '2024-10-01-00-00-00', '2025-01-02-00-00-00']) AS stamp
    FROM map_catalog
), map_counts AS (
    SELECT c.stamp, coalesce(c.campaign, '') AS campaign, count(*) AS maps, count(untied) AS played_maps,
           count(*) FILTER (untied) AS untied_maps
    FROM listed c
    LEFT JOIN leaders l ON l.stamp = c.stamp AND l.map_name = c.map_name AND l.campaign IS NOT DISTINCT FROM c.campaign
    GROUP BY ALL
), record_counts AS (
    SELECT stamp, coalesce(campaign, '') AS campaign, count(*) AS records, sum(points)::BIGINT AS points
    FROM earlier_map_records
    GROUP BY ALL
)
SELECT stamp, campaign, coalesce(records, 0) AS records, coalesce(points, 0) AS points, maps, played_maps, untied_maps
FROM map_counts LEFT JOIN record_counts USING (stamp, campaign)
