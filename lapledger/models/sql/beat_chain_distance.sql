-- A breadth-first search, one hop at a time.
-- uses: placed_bests
WITH RECURSIVE steps AS (
    SELECT DISTINCT a.account_id AS ahead_id, b.account_id AS behind_id
    FROM placed_bests a JOIN placed_bests b ON a.map_id = b.map_id AND a.place + 1 = b.place
), champion AS (
    SELECT account_id FROM placed_bests WHERE place = 1 GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
), reached(account_id, hops, via_id) USING KEY (account_id) AS (
    SELECT account_id, 0::BIGINT, NULL::VARCHAR FROM champion
    UNION ALL
    SELECT behind_id, min(hops) + 1, min(ahead_id)
    FROM reached JOIN steps ON ahead_id = account_id
    WHERE behind_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY behind_id
)
SELECT * FROM reached
