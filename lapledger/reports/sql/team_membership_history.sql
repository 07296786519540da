-- Whether a name is in a team is noted for every team it ever has, at the start and after each of its edits.
WITH edits AS (
    SELECT username, edited_at, CASE WHEN edit_kind = 'set' THEN team END AS new_team
    FROM team_edits
    WHERE edit_kind IN ('set', 'remove')
    QUALIFY row_number() OVER (PARTITION BY username, edited_at ORDER BY edit_id DESC) = 1
), notes AS (
    SELECT DISTINCT username, team, NULL::TIMESTAMPTZ AS since, true AS inside FROM team_list
    UNION ALL
    SELECT username, team, edited_at, team IS NOT DISTINCT FROM new_team
    FROM (SELECT username, team FROM team_list UNION SELECT username, new_team FROM edits) JOIN edits USING (username)
), turns AS (
    SELECT * FROM notes
    WHERE username <> '' AND team <> ''
    QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY username, team ORDER BY since NULLS FIRST)
)
SELECT username, team, (row_number() OVER in_time + 1) // 2 AS spell_no, since AS valid_from,
       lead(since) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY username, team ORDER BY since NULLS FIRST)
QUALIFY inside
