-- uses: map_records
SELECT *, rank() OVER (PARTITION BY campaign ORDER BY points DESC) AS campaign_rank,
       row_number() OVER (ORDER BY points DESC, username, campaign) AS place
FROM (
    SELECT campaign, username, sum(points)::BIGINT AS points, count(DISTINCT map_id) AS maps
    FROM map_records
    WHERE campaign <> ''
    GROUP BY ALL
)
