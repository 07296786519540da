-- uses: dated_drives
SELECT drive_date, count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS late,
       count(DISTINCT account_id) FILTER (punctual) AS accounts
FROM (SELECT *, timezone('UTC', first_fetched) < drive_date + 8 AS punctual FROM dated_drives)
GROUP BY drive_date
