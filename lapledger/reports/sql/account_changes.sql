-- uses: lookup_entries, resolved_names, personal_bests
SELECT e.username, n.player_id, e.player_id AS former_id, max(lookup_id) AS last_lookup,
       count(DISTINCT map_id) AS bests_left
FROM lookup_entries e
JOIN resolved_names n ON n.username = e.username AND n.player_id <> e.player_id
LEFT JOIN personal_bests ON account_id = e.player_id
GROUP BY 1, 2, 3
