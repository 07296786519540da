SELECT DISTINCT username, nullif(team, '') AS team FROM team_list WHERE username <> ''
