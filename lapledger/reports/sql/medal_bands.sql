-- uses: drive_history
SELECT map_id, record_medal, count(*) AS drives, min(record_time) AS fastest, max(record_time) AS slowest,
       count(*) FILTER (contradicted) AS conflicts
FROM (
    SELECT *,
           EXISTS (SELECT 1 FROM drive_history o
                   WHERE o.map_id = d.map_id AND o.record_time < d.record_time AND o.record_medal < d.record_medal)
               AS contradicted
    FROM drive_history d
)
GROUP BY ALL
