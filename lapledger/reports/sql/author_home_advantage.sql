-- uses: leaderboard_export
SELECT *, led / nullif(contested, 0) AS lead_share
FROM (
    SELECT author, count(DISTINCT map_id) AS maps, count(DISTINCT account_id) FILTER (account_id <> author) AS visitors,
           count(*) FILTER (account_id = author AND players > 1) AS contested,
           count(*) FILTER (account_id = author AND players > 1 AND second_rank = 1) AS led
    FROM (SELECT DISTINCT author, map_id FROM favorite_list WHERE author IS NOT NULL)
    LEFT JOIN leaderboard_export USING (map_id)
    GROUP BY author
)
