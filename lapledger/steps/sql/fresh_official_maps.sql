-- uses: official_maps
SELECT * FROM official_maps
