WITH best AS (
  SELECT race_id, driver_id, max(number) AS score
  FROM sprint_results LEFT JOIN numbers ON points = written
  WHERE driver_id IS NOT NULL
  GROUP BY ALL
), totals AS (
  SELECT strftime(m, '%Y-%m') AS ym, driver_id, sum(score) FILTER (score >= 0) AS points_m
  FROM best JOIN race_dates USING (race_id)
  GROUP BY ALL
)
SELECT ym, row_number() OVER (PARTITION BY ym ORDER BY points_m DESC NULLS LAST, driver_id) AS pos,
  driver_id, points_m,
  (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS mom_growth
FROM totals
WINDOW own AS (PARTITION BY driver_id ORDER BY ym)
QUALIFY pos <= 10
