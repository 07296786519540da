-- uses: personal_bests, player_data
SELECT map_id, player_id, record_time, username, team FROM personal_bests JOIN player_data ON player_id = account_id
