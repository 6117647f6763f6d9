SELECT m, count(*) AS n_constructors, max(points_m) AS best_points_m FROM gold GROUP BY m
