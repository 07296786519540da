-- uses: judged_responses
SELECT response_id, endpoint, verdict, CASE WHEN verdict = 'ok' THEN json_array_length(listed)::BIGINT END AS entries
FROM judged_responses
