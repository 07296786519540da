-- uses: personal_bests, load_record_responses
WITH merged AS (
    SELECT * FROM (
        SELECT * FROM personal_bests
        UNION ALL
        SELECT map_id, account_id, record_time, driven_at, record_medal
        FROM load_record_responses
        WHERE verdict = 'valid'
    )
    QUALIFY row_number() OVER (PARTITION BY map_id, account_id ORDER BY record_time, driven_at, record_medal DESC) = 1
)
SELECT m.*,
       CASE WHEN b.map_id IS NULL THEN 'inserted'
            WHEN (m.record_time, m.driven_at, m.record_medal) = (b.record_time, b.driven_at, b.record_medal)
                THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM merged m LEFT JOIN personal_bests b ON b.map_id = m.map_id AND b.account_id = m.account_id
