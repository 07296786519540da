-- uses: response_entries
WITH updates AS (
    SELECT * FROM (
        SELECT *, entry ->> '$.uid' AS map_uid, entry ->> '$.mapId' AS new_id, entry ->> '$.name' AS new_name
        FROM response_entries
        WHERE endpoint IN ('details', 'favorites')
    )
    WHERE map_uid IS NOT NULL AND new_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY map_uid ORDER BY fetched_at DESC, response_id DESC, entry_pos DESC) = 1
)
SELECT map_uid, coalesce(new_id, d.map_id) AS map_id, coalesce(new_name, d.map_name) AS map_name,
       CASE WHEN d.map_id IS NULL THEN 'inserted'
            WHEN new_id <> d.map_id OR coalesce(new_name, d.map_name) IS DISTINCT FROM d.map_name THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM (SELECT DISTINCT * FROM map_details) d FULL JOIN updates USING (map_uid)
