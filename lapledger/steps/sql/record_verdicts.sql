-- uses: judged_records
SELECT map_id, account_id, time_ms AS record_time, coalesce(reason, 'valid') AS verdict FROM judged_records
