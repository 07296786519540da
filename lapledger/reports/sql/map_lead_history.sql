-- uses: drive_history
WITH records AS (
    SELECT * FROM drive_history
    QUALIFY coalesce(record_time < min(record_time) OVER (
        PARTITION BY map_id ORDER BY driven_at, record_time, account_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT map_id, row_number() OVER in_turn AS record_no, account_id, record_time, driven_at AS set_at,
       lead(driven_at) OVER in_turn AS beaten_at, lag(account_id) OVER in_turn AS previous_holder,
       lag(record_time) OVER in_turn - record_time AS gain_ms
FROM records
WINDOW in_turn AS (PARTITION BY map_id ORDER BY driven_at)
