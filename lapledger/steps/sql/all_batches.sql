-- uses: valid_records, load_record_responses
SELECT * FROM valid_records
UNION ALL
SELECT map_id, account_id, driven_at, record_time, record_medal, fetched_at
FROM load_record_responses JOIN landed_responses USING (response_id)
WHERE verdict = 'valid'
