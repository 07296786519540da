-- uses: map_catalog
SELECT * FROM map_catalog WHERE source_rank = 2
