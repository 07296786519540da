-- uses: map_catalog, map_records
SELECT *,
       CASE WHEN missing = 0 THEN rank() OVER (PARTITION BY campaign, missing ORDER BY total_time) END AS finisher_rank
FROM (
    SELECT campaign, player_id, count(*) AS played, max(maps) - count(*) AS missing,
           sum(record_time)::BIGINT AS total_time
    FROM (SELECT DISTINCT campaign, map_id, player_id, record_time FROM map_records WHERE campaign <> '')
    JOIN (SELECT campaign, count(DISTINCT map_id) AS maps FROM map_catalog GROUP BY ALL) USING (campaign)
    GROUP BY ALL
)
