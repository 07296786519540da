-- The catalog with each row's level.
-- uses: map_catalog
SELECT * EXCLUDE (map_number),
       coalesce(CASE WHEN map_number >= 1 THEN (map_number - 1) // 5 ELSE (map_number - 5) // 5 END, -1) AS map_level
FROM (
    SELECT *,
           try_cast(regexp_extract(string_split(map_name, ' - ')[2], '^ *([+-]?[0-9]{1,18}) *$', 1) AS BIGINT)
               AS map_number
    FROM map_catalog
)
