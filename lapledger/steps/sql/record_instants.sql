-- uses: judged_records
SELECT map_id, account_id, driven_at, instant FROM judged_records
