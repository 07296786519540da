-- uses: personal_bests, valid_records
SELECT *
FROM personal_bests
JOIN (SELECT map_id, account_id, max(fetched_at) AS last_fetched FROM valid_records GROUP BY ALL)
    USING (map_id, account_id)
