-- The scored rows of named maps, with their position under the name.
-- uses: map_records
SELECT *,
       row_number() OVER (PARTITION BY map_name
                          ORDER BY map_id, record_time, player_id, campaign NULLS FIRST, username) AS position
FROM map_records
WHERE map_name IS NOT NULL
