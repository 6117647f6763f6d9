SELECT m, count(*) AS n_rows, count(DISTINCT race_id) AS n_races,
  count(DISTINCT constructor_id) AS n_constructors,
  min(race_date) AS first_date, max(race_date) AS last_date, sum(points) AS total_points
FROM month_layer GROUP BY m
