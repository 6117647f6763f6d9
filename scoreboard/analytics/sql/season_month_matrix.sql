SELECT constructor_id, year(m)::INT AS season, constructor_name,
  max(points_m) FILTER (month(m) = 1) AS m01, max(points_m) FILTER (month(m) = 2) AS m02,
  max(points_m) FILTER (month(m) = 3) AS m03, max(points_m) FILTER (month(m) = 4) AS m04,
  max(points_m) FILTER (month(m) = 5) AS m05, max(points_m) FILTER (month(m) = 6) AS m06,
  max(points_m) FILTER (month(m) = 7) AS m07, max(points_m) FILTER (month(m) = 8) AS m08,
  max(points_m) FILTER (month(m) = 9) AS m09, max(points_m) FILTER (month(m) = 10) AS m10,
  max(points_m) FILTER (month(m) = 11) AS m11, max(points_m) FILTER (month(m) = 12) AS m12,
  sum(points_m) AS season_points
FROM gold GROUP BY ALL
