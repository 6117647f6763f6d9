SELECT * EXCLUDE (origin),
  (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS mom_growth
FROM any_totals
WHERE origin = IF(year(m) = 2024, 'history and feed', 'history')
WINDOW own AS (PARTITION BY constructor_id ORDER BY m)
