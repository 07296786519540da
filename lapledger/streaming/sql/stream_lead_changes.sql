-- uses: valid_records
WITH after_runs AS (
    SELECT DISTINCT map_id, fetched_at,
           min({'record_time': record_time, 'driven_at': driven_at, 'account_id': account_id})
               OVER (PARTITION BY map_id ORDER BY fetched_at) AS best
    FROM valid_records
)
SELECT map_id, fetched_at, best.account_id AS leader_id, best.record_time AS best_time,
       lag(best.account_id) OVER by_run AS previous_id, lag(best.record_time) OVER by_run AS previous_time
FROM after_runs
WINDOW by_run AS (PARTITION BY map_id ORDER BY fetched_at)
QUALIFY leader_id IS DISTINCT FROM previous_id
