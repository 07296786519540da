-- uses: lookup_entries
SELECT username, player_id
FROM lookup_entries
QUALIFY row_number() OVER (PARTITION BY username ORDER BY lookup_id DESC, player_id DESC) = 1
