-- The scored table as each archived or published run of the season saw it.
-- uses: valid_records, map_catalog, player_data
WITH runs(stamp, fetched_before) AS (
    VALUES ('2024-04-01-00-00-00', TIMESTAMPTZ '2024-04-01 00:00:00+00'),
           ('2024-07-01-00-00-00', TIMESTAMPTZ '2024-07-01 00:00:00+00'),
           ('2024-10-01-00-00-00', TIMESTAMPTZ '2024-10-01 00:00:00+00'),
           ('2024-12-01-00-00-00', TIMESTAMPTZ '2024-12-01 00:00:00+00'),
           ('2025-01-02-00-00-00', TIMESTAMPTZ 'infinity')
), seen AS (
    SELECT stamp, map_id, account_id AS player_id, min(record_time) AS record_time
    FROM valid_records JOIN runs ON fetched_at < fetched_before
    GROUP BY ALL
)
SELECT stamp, map_id, map_name, campaign, player_id, username, team, record_time,
       greatest(least(count(*) OVER (PARTITION BY stamp, map_id), 3) + 1
                - rank() OVER (PARTITION BY stamp, map_id ORDER BY record_time // 1000), 0) AS points
FROM seen JOIN map_catalog USING (map_id) JOIN player_data USING (player_id)
