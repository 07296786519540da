-- uses: resolved_names, drive_history
SELECT edit_id, username, team, player_id, count(driven_at) AS drives, min(driven_at) AS first_drive
FROM (SELECT DISTINCT * FROM team_edits WHERE edit_kind = 'set' AND team <> '' AND username <> '')
JOIN resolved_names USING (username)
LEFT JOIN drive_history
    ON account_id = player_id AND driven_at >= edited_at AND driven_at < edited_at + INTERVAL 168 HOUR
GROUP BY ALL
