-- uses: player_data
SELECT username, nullif(player_id, '') AS player_id, team FROM player_data
