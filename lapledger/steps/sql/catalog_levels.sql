-- uses: levelled_catalog
SELECT map_id, map_name, map_level FROM levelled_catalog
