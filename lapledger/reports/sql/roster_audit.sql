-- uses: resolved_names
WITH listed AS (
    SELECT username, nullif(team, '') AS team, player_id
    FROM team_list LEFT JOIN resolved_names USING (username)
    WHERE username <> ''
), issues AS (
    SELECT 'unresolved' AS issue, username FROM listed WHERE player_id IS NULL
    UNION SELECT 'no_team', username FROM listed WHERE team IS NULL
    UNION SELECT 'two_teams', username FROM listed GROUP BY username HAVING count(DISTINCT team) > 1
    UNION SELECT 'repeated_line', username FROM listed GROUP BY username, team HAVING count(*) > 1
    UNION SELECT 'shared_id', a.username FROM listed a JOIN listed b USING (player_id) WHERE a.username <> b.username
), spellings AS (
    SELECT username, resolves,
           translate(trim(username, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose_name
    FROM (
        SELECT username, true AS resolves FROM resolved_names
        UNION
        SELECT username, player_id IS NOT NULL FROM listed
    )
), lookalikes AS (
    SELECT username, min(username) FILTER (resolves) OVER (PARTITION BY loose_name) AS lookalike FROM spellings
)
SELECT issue, username, lines, CASE WHEN issue = 'unresolved' THEN lookalike END AS suggestion
FROM issues
JOIN (SELECT username, count(*) AS lines FROM listed GROUP BY ALL) USING (username)
JOIN lookalikes USING (username)
