-- uses: dated_drives
WITH steps AS (
    SELECT *,
           min(record_time) OVER (PARTITION BY map_id, account_id ORDER BY driven_at, record_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - record_time AS gain
    FROM dated_drives
)
SELECT map_id, account_id, count(*) FILTER (gain > 0) AS improvements,
       max(record_time) FILTER (gain IS NULL) AS first_time, min(record_time) AS best_time, max(gain) AS biggest_gain,
       max(drive_date) FILTER (gain > 0) - min(drive_date) AS days_to_best
FROM steps
GROUP BY ALL
HAVING max(gain) > 0
