SELECT map_id, account_id, record_time,
       last(verdict ORDER BY decided_at, verdict_id) AS ruling,
       max(decided_at) AS decided_at,
       count(DISTINCT verdict_id) AS verdicts,
       first(verdict ORDER BY decided_at, verdict_id) <> last(verdict ORDER BY decided_at, verdict_id) AS overturned
FROM referee_verdicts
WHERE verdict IN ('cheated', 'clean') AND map_id IS NOT NULL AND account_id IS NOT NULL AND record_time IS NOT NULL
GROUP BY map_id, account_id, record_time
