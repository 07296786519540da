WITH deciding AS (
    SELECT * FROM team_edits
    WHERE username <> '' AND edit_kind IN ('set', 'remove')
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT username, nullif(team, '') AS team, edit_id FROM deciding WHERE edit_kind = 'set'
UNION
SELECT username, nullif(team, ''), NULL FROM team_list ANTI JOIN deciding USING (username) WHERE username <> ''
