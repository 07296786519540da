-- uses: map_records, map_stats, campaign_stats, player_data
WITH sized(table_name, points, longest) AS (
    SELECT 'map_records', points,
           greatest(length(map_id), length(map_name), length(player_id), length(username), length(team),
                    length(campaign))
    FROM map_records
    UNION ALL
    SELECT 'map_stats', points,
           greatest(length(map_name), length(campaign), length(username), length(second_user), length(points_str))
    FROM map_stats
    UNION ALL SELECT 'campaign_stats', points, greatest(length(campaign), length(team), length(mvp)) FROM campaign_stats
    UNION ALL SELECT 'player_data', 0, greatest(length(username), length(player_id), length(team)) FROM player_data
), owed(target, table_name) AS (
    SELECT target, unnest(['map_records', 'map_stats', 'campaign_stats', 'player_data'][:size])
    FROM (VALUES ('table', 4), ('quarantine', 4), ('snapshot', 2)) targets(target, size)
)
SELECT target, owed.table_name, count(longest) AS row_count, coalesce(sum(points), 0)::BIGINT AS points_sum,
       coalesce(max(longest), 0) AS longest_text
FROM owed
LEFT JOIN sized ON sized.table_name = owed.table_name
               AND (target = 'snapshot' OR (longest > 200) = (target = 'quarantine'))
GROUP BY ALL
