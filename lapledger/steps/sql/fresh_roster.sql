-- uses: player_data
SELECT * FROM player_data
