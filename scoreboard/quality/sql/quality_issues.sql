SELECT (SELECT count(*) FROM any_best WHERE origin = 'history' AND points < 0) AS neg_points_found,
  count(*) - count(points) AS missing_points,
  count(*) - count(constructor_name) AS missing_constructor_name
FROM silver
