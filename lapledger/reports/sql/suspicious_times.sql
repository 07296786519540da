-- uses: placed_bests
WITH centered AS (
    SELECT *, max(record_time) FILTER (place = ceil(players / 2)) OVER (PARTITION BY map_id) AS median_time
    FROM placed_bests
    WHERE players >= 10
), spreads AS (
    SELECT map_id, abs(record_time - median_time) AS spread
    FROM centered
    QUALIFY row_number() OVER (PARTITION BY map_id ORDER BY abs(record_time - median_time)) = ceil(players / 2)
)
SELECT map_id, account_id, record_time, median_time, spread, (median_time - record_time) / spread AS score
FROM centered JOIN spreads USING (map_id)
WHERE spread > 0 AND median_time - record_time > 6 * spread
