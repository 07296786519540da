-- uses: player_data
SELECT *, true AS rebuilt FROM player_data
