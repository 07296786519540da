-- Each account takes the lowest id that a neighbour offers, until none changes.
-- uses: placed_bests
WITH RECURSIVE links AS (
    SELECT DISTINCT a.account_id, b.account_id AS rival_id
    FROM placed_bests a JOIN placed_bests b ON a.map_id = b.map_id AND a.place + b.place = 3
    WHERE a.place <= 2 AND b.place <= 2
), labelled(account_id, group_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM links
    UNION ALL
    SELECT links.rival_id, min(changed.group_id)
    FROM labelled changed
    JOIN links ON links.account_id = changed.account_id
    JOIN recurring.labelled known ON known.account_id = links.rival_id
    WHERE changed.group_id < known.group_id
    GROUP BY links.rival_id
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, rivals
FROM labelled JOIN (SELECT account_id, count(*) AS rivals FROM links GROUP BY ALL) USING (account_id)
