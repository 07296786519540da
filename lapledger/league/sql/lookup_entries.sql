SELECT lookup_id, entry.key AS username, entry.value ->> '$' AS player_id
FROM (SELECT lookup_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM account_lookups) answers,
     json_each(answers.body) entry
WHERE json_type(answers.body) = 'OBJECT' AND entry.type <> 'NULL'
