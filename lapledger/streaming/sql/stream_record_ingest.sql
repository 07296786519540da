-- uses: load_record_responses
SELECT DISTINCT map_id, account_id, driven_at, record_time, record_medal
FROM load_record_responses
WHERE verdict = 'valid'
