SELECT constructor_id, m, count(points) FILTER (months_old < 12) AS scored_months,
  sum(points) FILTER (months_old < 12) AS points_12m,
  max(points) FILTER (months_old < 12) AS best_12m,
  sum(points * pow(0.5, months_old / 6)) AS decayed_points
FROM (
  SELECT constructor_id, g.m, e.points_m AS points, date_diff('month', e.m, g.m) AS months_old
  FROM team_gold g JOIN team_gold e USING (constructor_id)
  WHERE e.m <= g.m
)
GROUP BY constructor_id, m
