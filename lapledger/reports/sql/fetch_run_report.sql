-- uses: judged_records, drive_history
WITH runs AS (
    SELECT fetched_at, count(*) AS raw_rows, count(reason) AS invalid FROM judged_records GROUP BY ALL
), lags AS (
    SELECT first_fetched AS fetched_at, floor((epoch_us(first_fetched) - epoch_us(driven_at)) / 1e6)::BIGINT AS seconds
    FROM drive_history
)
SELECT fetched_at, raw_rows, invalid, count(seconds) AS new_drives, raw_rows - invalid - count(seconds) AS repeats,
       count(*) FILTER (seconds > 86400) AS late_drives, max(seconds) AS max_lag
FROM runs LEFT JOIN lags USING (fetched_at)
GROUP BY fetched_at, raw_rows, invalid
