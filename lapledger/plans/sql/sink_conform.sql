-- uses: map_stats
SELECT nullif(map_name, '') AS map_name, nullif(campaign, '') AS campaign, nullif(username, '') AS username,
       best_time, record_medal, points, nullif(second_user, '') AS second_user, gap,
       multi_user::BIGINT AS multi_user, untied::BIGINT AS untied, nullif(points_str, '') AS points_str,
       nullif(concat_ws(',',
           CASE WHEN length(map_name) > 200 THEN 'map_name' END,
           CASE WHEN length(campaign) > 200 THEN 'campaign' END,
           CASE WHEN length(username) > 200 THEN 'username' END,
           CASE WHEN length(second_user) > 200 THEN 'second_user' END,
           CASE WHEN length(points_str) > 200 THEN 'points_str' END), '') AS too_long
FROM map_stats
