-- uses: response_entries
SELECT response_id, entry ->> '$.name' AS map_name, entry ->> '$.mapId' AS map_id, entry ->> '$.uid' AS map_uid
FROM response_entries
WHERE endpoint = 'details'
