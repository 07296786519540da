-- Every best with its place on its map.
-- uses: personal_bests
SELECT *, row_number() OVER (PARTITION BY map_id ORDER BY record_time, account_id) AS place,
       count(*) OVER (PARTITION BY map_id) AS players
FROM personal_bests
