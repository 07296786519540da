-- uses: map_records
SELECT *,
       rank() OVER (PARTITION BY campaign ORDER BY medal_4 DESC, medal_3 DESC, medal_2 DESC, medal_1 DESC) AS medal_rank
FROM (
    SELECT campaign, team,
           count(*) FILTER (record_medal = 4) AS medal_4, count(*) FILTER (record_medal = 3) AS medal_3,
           count(*) FILTER (record_medal = 2) AS medal_2, count(*) FILTER (record_medal = 1) AS medal_1,
           count(*) FILTER (record_medal = 0) AS medal_0,
           count(*) FILTER (record_medal NOT BETWEEN 0 AND 4) AS medal_other
    FROM (SELECT DISTINCT campaign, team, map_id, player_id, record_medal FROM map_records)
    WHERE campaign <> '' AND team IS NOT NULL
    GROUP BY ALL
)
