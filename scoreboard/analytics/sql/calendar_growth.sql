WITH months AS (
  SELECT constructor_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m
  FROM team_gold GROUP BY constructor_id
), series AS (
  SELECT constructor_id, m, g.m IS NOT NULL AS observed, IF(observed, g.points_m, 0) AS points_m
  FROM months LEFT JOIN team_gold g USING (constructor_id, m)
)
SELECT *,
  (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS calendar_growth
FROM series
WINDOW own AS (PARTITION BY constructor_id ORDER BY m)
