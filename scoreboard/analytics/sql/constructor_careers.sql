WITH careers AS (
  SELECT constructor_id, constructor_name, min(m) AS first_m, max(m) AS last_m,
    count(*) AS n_months, sum(points_m) AS career_points,
    first(m ORDER BY points_m DESC, m) FILTER (points_m IS NOT NULL) AS best_m,
    max(points_m) AS best_points_m,
    count(*) FILTER (pos = 1) AS months_led, count(*) FILTER (pos <= 10) AS months_top_ten
  FROM ranking GROUP BY ALL
)
SELECT *,
  row_number() OVER (ORDER BY career_points DESC NULLS LAST, constructor_id NULLS LAST) AS pos
FROM careers
