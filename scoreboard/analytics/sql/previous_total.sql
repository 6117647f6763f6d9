SELECT constructor_id, m, points_m, lag(m) OVER own AS prev_m,
  lag(points_m) OVER own AS prev_points_m, date_diff('month', prev_m, m)::INT AS months_back,
  CASE WHEN mom_growth IS NOT NULL THEN IF(months_back = 1, 'adjacent', 'across_gap')
       WHEN prev_m IS NULL THEN 'first_month'
       WHEN points_m IS NULL THEN 'total_missing'
       WHEN prev_points_m IS NULL THEN 'previous_missing'
       ELSE 'previous_zero' END AS growth_basis
FROM gold
WINDOW own AS (PARTITION BY constructor_id ORDER BY m)
