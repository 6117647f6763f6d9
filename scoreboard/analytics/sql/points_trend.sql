WITH observed AS (
  SELECT constructor_id, points_m AS y,
    date_diff('month', min(m) OVER (PARTITION BY constructor_id), m) AS x
  FROM team_gold WHERE points_m IS NOT NULL
), fits AS (
  SELECT constructor_id, count(*) AS n_months, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
    IF(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r2
  FROM observed GROUP BY ALL HAVING count(*) >= 3
)
SELECT constructor_id, n_months, IF(abs(b) < 1e-9, 0, b) AS slope,
  IF(abs(a) < 1e-9, 0, a) AS intercept, IF(r2 < 1e-9, 0, r2) AS r_squared
FROM fits
