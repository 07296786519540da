-- uses: personal_bests
SELECT map_id, account_id, record_time, record_time // 1000 AS "second" FROM personal_bests
