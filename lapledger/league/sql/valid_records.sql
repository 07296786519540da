-- uses: judged_records
SELECT map_id, account_id, instant AS driven_at, time_ms AS record_time, medal AS record_medal, fetched_at
FROM judged_records
WHERE reason IS NULL
