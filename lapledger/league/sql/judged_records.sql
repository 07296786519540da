-- Every fetched record with its instant, and the reason to reject it, if any.
SELECT *,
       CASE WHEN map_id IS NULL OR account_id IS NULL THEN 'missing_id'
            WHEN coalesce(time_ms, 0) < 1 THEN 'bad_time'
            WHEN medal IS NULL THEN 'missing_medal'
            WHEN instant IS NULL THEN 'bad_timestamp'
       END AS reason
FROM (
    SELECT map_id, account_id, driven_at, record_score.time_ms AS time_ms, medal, fetched_at,
           CASE WHEN driven_at NOT LIKE '0000%' AND regexp_full_match(driven_at,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
                THEN try_cast(driven_at AS TIMESTAMPTZ)
           END AS instant
    FROM race_records
)
