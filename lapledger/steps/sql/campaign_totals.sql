-- uses: map_records
SELECT campaign, username, sum(points)::BIGINT AS points
FROM map_records
WHERE campaign <> ''
GROUP BY campaign, username
