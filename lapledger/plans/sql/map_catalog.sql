-- uses: official_maps, player_data
SELECT * FROM official_maps
UNION ALL
SELECT 'Favorites', map_name, map_id, map_uid, 2, 0, list_pos FROM favorite_list JOIN player_data ON author = player_id
