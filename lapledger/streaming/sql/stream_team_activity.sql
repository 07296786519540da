-- uses: dated_drives, player_data
SELECT timezone('UTC', (drive_date - days_back::INT)::TIMESTAMP) AS window_start, team, count(*) AS drives,
       max(driven_at) AS last_drive
FROM (SELECT *, unnest(range(7)) AS days_back FROM dated_drives)
JOIN (SELECT DISTINCT player_id, team FROM player_data WHERE team IS NOT NULL) ON player_id = account_id
GROUP BY ALL
