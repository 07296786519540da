-- uses: campaign_stats
WITH against_others AS (
    SELECT *,
           (SELECT coalesce(max(points), 0) FROM campaign_stats o WHERE o.campaign = s.campaign AND o.team <> s.team)
               AS best_other
    FROM campaign_stats s
), totals AS (
    SELECT team, sum(points)::BIGINT AS total, count(*) FILTER (points > 0) AS campaigns_scored,
           count(*) FILTER (points > best_other) AS campaigns_won,
           count(*) FILTER (points > 0 AND points = best_other) AS campaigns_shared
    FROM against_others
    GROUP BY team
)
SELECT team, total AS points, campaigns_scored, campaigns_won, campaigns_shared,
       rank() OVER (ORDER BY total DESC) AS team_rank, max(total) OVER () - total AS behind
FROM totals
