-- uses: response_entries
WITH raw AS (
    SELECT response_id, entry_pos, entry ->> '$.mapId' AS map_id, entry ->> '$.accountId' AS account_id,
           entry ->> '$.timestamp' AS stamp, entry -> '$.recordScore.time' AS score, entry -> '$.medal' AS medal
    FROM response_entries
    WHERE endpoint = 'records'
), typed AS (
    SELECT response_id, entry_pos, map_id, account_id,
           CASE WHEN stamp NOT LIKE '0000%' AND regexp_full_match(stamp,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
                THEN try_cast(stamp AS TIMESTAMPTZ)
           END AS driven_at,
           CASE WHEN json_type(score) IN ('BIGINT', 'UBIGINT') THEN try_cast(score AS BIGINT) END AS record_time,
           CASE WHEN json_type(medal) IN ('BIGINT', 'UBIGINT') THEN try_cast(medal AS BIGINT) END AS record_medal
    FROM raw
)
SELECT *,
       CASE WHEN map_id IS NULL OR account_id IS NULL THEN 'missing_id'
            WHEN coalesce(record_time, 0) < 1 THEN 'bad_time'
            WHEN record_medal IS NULL THEN 'missing_medal'
            WHEN driven_at IS NULL THEN 'bad_timestamp'
            ELSE 'valid'
       END AS verdict
FROM typed
