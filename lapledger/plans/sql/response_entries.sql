-- The list entries of the readable responses.
-- uses: judged_responses
SELECT response_id, endpoint, fetched_at, unnest(json_extract(listed, '$[*]')) AS entry,
       generate_subscripts(json_extract(listed, '$[*]'), 1) - 1 AS entry_pos
FROM judged_responses
WHERE verdict = 'ok'
