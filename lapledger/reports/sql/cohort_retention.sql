-- uses: dated_drives
WITH starters AS (SELECT account_id, min(drive_month) AS cohort FROM dated_drives GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, drive_month) AS months_later, count(DISTINCT account_id) AS accounts,
       cohort_size, count(DISTINCT account_id) / cohort_size AS retention
FROM dated_drives
JOIN starters USING (account_id)
JOIN (SELECT cohort, count(*) AS cohort_size FROM starters GROUP BY ALL) USING (cohort)
GROUP BY cohort, drive_month, cohort_size
