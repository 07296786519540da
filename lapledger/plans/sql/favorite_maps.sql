-- uses: player_data
SELECT 'Favorites' AS campaign, map_name, map_id, map_uid
FROM favorite_list JOIN player_data ON author = player_id
