-- uses: map_records, player_data
WITH placed AS (
    SELECT bucket_ms, team, count(*) OVER (PARTITION BY bucket_ms, map_id) AS field,
           rank() OVER (PARTITION BY bucket_ms, map_id ORDER BY record_time // bucket_ms) - 1 AS ahead
    FROM (SELECT *, unnest([1, 100, 1000])::BIGINT AS bucket_ms FROM map_records)
    UNION ALL
    SELECT unnest([1, 100, 1000]), team, 0, 0 FROM player_data
)
SELECT *, rank() OVER (PARTITION BY podium, bucket_ms ORDER BY points DESC) AS team_rank
FROM (
    SELECT podium, bucket_ms, team, sum(greatest(least(field, podium) - ahead, 0))::BIGINT AS points
    FROM (SELECT *, unnest([3, 5, 10])::BIGINT AS podium FROM placed)
    WHERE team IS NOT NULL
    GROUP BY ALL
)
