SELECT count(*) AS n_rows, count(DISTINCT (race_id, constructor_id)) AS n_pairs,
  count(*) - count(points) AS missing_points, count(*) - count(race_date) AS missing_dates
FROM bronze
