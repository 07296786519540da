-- uses: map_catalog
SELECT 'unknown_uid' AS issue, map_uid AS subject, count(*) AS occurrences
FROM (SELECT unnest(playlist).map_uid AS map_uid FROM official_campaigns) ANTI JOIN map_details USING (map_uid)
WHERE map_uid IS NOT NULL
GROUP BY map_uid
UNION ALL
SELECT 'listed_twice', map_id, count(*) FROM map_catalog GROUP BY map_id HAVING count(*) > 1
UNION ALL
SELECT 'shared_name', map_name, count(DISTINCT map_id)
FROM map_catalog
WHERE map_name <> ''
GROUP BY map_name
HAVING count(DISTINCT map_id) > 1
UNION ALL
SELECT 'no_name', map_id, count(*) FROM map_catalog WHERE coalesce(map_name, '') = '' GROUP BY map_id
