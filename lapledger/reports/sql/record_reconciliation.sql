-- uses: judged_records, map_catalog, player_data
WITH fates AS (
    SELECT map_id,
           CASE WHEN reason IS NOT NULL THEN 'invalid'
                WHEN copy_no > 1 THEN 'repeat'
                WHEN row_number() OVER (PARTITION BY reason, map_id, account_id, copy_no ORDER BY time_ms) > 1
                    THEN 'superseded'
                WHEN map_id NOT IN (SELECT map_id FROM map_catalog) THEN 'off_catalog'
                WHEN account_id NOT IN (SELECT player_id FROM player_data) THEN 'off_roster'
                ELSE 'scored'
           END AS fate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reason, map_id, account_id, instant, time_ms) AS copy_no
        FROM judged_records
    )
)
SELECT map_id, count(*) AS raw_rows, count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'repeat') AS repeats, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'off_catalog') AS off_catalog, count(*) FILTER (fate = 'off_roster') AS off_roster,
       count(*) FILTER (fate = 'scored') AS scored
FROM fates
GROUP BY map_id
