WITH totals AS (
  SELECT m, points_m, row_number() OVER (PARTITION BY m ORDER BY points_m DESC) AS place
  FROM team_gold WHERE points_m IS NOT NULL
), differences AS (
  SELECT m, sum(abs(a.points_m - b.points_m)) AS apart
  FROM totals a JOIN totals b USING (m) GROUP BY m
)
SELECT m, count(*) AS n_constructors, sum(points_m) AS total_points,
  quantile_cont(points_m, 0.5) AS median_points, quantile_cont(points_m, 0.9) AS p90_points,
  sum(points_m) FILTER (place <= 10) / nullif(total_points, 0) AS top_ten_share,
  apart / nullif(2 * n_constructors * total_points, 0) AS gini
FROM totals JOIN differences USING (m)
GROUP BY m, apart
