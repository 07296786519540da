-- uses: dated_drives
WITH calendar AS (
    SELECT unnest(generate_series(min(drive_date), max(drive_date), INTERVAL 1 DAY))::DATE AS today FROM dated_drives
), active AS (
    SELECT DISTINCT account_id, drive_date AS active_on, min(drive_date) OVER (PARTITION BY account_id) AS first_day
    FROM dated_drives
)
SELECT today AS drive_date, count(DISTINCT account_id) FILTER (active_on = today) AS active_1,
       count(DISTINCT account_id) FILTER (active_on > today - 7) AS active_7, count(DISTINCT account_id) AS active_28,
       count(DISTINCT account_id) FILTER (first_day = today) AS newcomers
FROM calendar LEFT JOIN active ON active_on BETWEEN today - 27 AND today
GROUP BY today
