SELECT (SELECT count(*) FROM bronze) AS bronze_rows,
  (SELECT count(*) FROM bronze WHERE race_date IS NULL) AS quarantined,
  (SELECT count(*) FROM month_layer) - count(*) AS dropped,
  count(*) AS n_rows,
  (SELECT count(*) FROM any_best WHERE origin = 'history' AND points < 0) AS neg_points_found,
  count(*) - count(points) AS missing_points,
  count(*) - count(constructor_name) AS missing_constructor_name,
  count(DISTINCT m) AS n_months, min(m) AS first_m, max(m) AS last_m
FROM silver
