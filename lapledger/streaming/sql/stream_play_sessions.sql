-- uses: drive_history
WITH paused AS (
    SELECT *,
           epoch_us(driven_at) - lag(epoch_us(driven_at)) OVER (PARTITION BY account_id ORDER BY driven_at) AS pause
    FROM drive_history
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY account_id ORDER BY driven_at) AS session_no
    FROM paused
)
SELECT account_id, min(driven_at) AS started_at, max(driven_at) AS ended_at, count(*) AS drives,
       count(DISTINCT map_id) AS maps
FROM numbered
GROUP BY account_id, session_no
