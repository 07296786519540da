-- uses: map_catalog
SELECT * FROM map_catalog
