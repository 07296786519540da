-- uses: map_stats
SELECT map_name, campaign, best_time, record_medal, points, gap, multi_user, untied FROM map_stats
