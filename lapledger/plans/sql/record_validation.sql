-- uses: judged_records
SELECT map_id, account_id, driven_at, time_ms, medal, fetched_at, reason FROM judged_records WHERE reason IS NOT NULL
