-- uses: map_stats
SELECT map_name, campaign, username, second_user, points_str FROM map_stats
