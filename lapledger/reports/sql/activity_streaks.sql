-- uses: dated_drives
WITH marked AS (
    SELECT *,
           drive_date - 1 IS DISTINCT FROM lag(drive_date) OVER (PARTITION BY account_id ORDER BY drive_date) AS opens
    FROM (SELECT DISTINCT account_id, drive_date FROM dated_drives)
), runs AS (
    SELECT account_id, first_day, count(*) AS days, max(drive_date) AS last_day
    FROM (
        SELECT *, max(drive_date) FILTER (opens) OVER (PARTITION BY account_id ORDER BY drive_date) AS first_day
        FROM marked
    )
    GROUP BY ALL
)
SELECT account_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start, max(last_day) AS last_active
FROM runs
GROUP BY account_id
