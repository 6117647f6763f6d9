SELECT constructor_id, g.m, g.points_m,
  max(e.points_m) FILTER (date_diff('month', e.m, g.m) = 12) AS prior_points_m,
  (g.points_m - prior_points_m) / nullif(prior_points_m, 0) AS yoy_growth,
  sum(e.points_m) FILTER (year(e.m) = year(g.m)) AS ytd_points,
  sum(e.points_m) FILTER (year(e.m) = year(g.m) - 1) AS prior_ytd_points
FROM team_gold g JOIN team_gold e USING (constructor_id)
WHERE month(e.m) <= month(g.m)
GROUP BY constructor_id, g.m, g.points_m
