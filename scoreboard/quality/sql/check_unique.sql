SELECT race_id, constructor_id, bronze_rows,
  (SELECT count(*) FROM results r
   WHERE r.race_id IS NOT DISTINCT FROM p.race_id
     AND r.constructor_id IS NOT DISTINCT FROM p.constructor_id) AS result_rows,
  (SELECT count(*) FROM races r WHERE r.race_id = p.race_id) AS race_rows,
  (SELECT count(*) FROM teams t WHERE t.constructor_id = p.constructor_id) AS constructor_rows,
  min_points, max_points
FROM (
  SELECT race_id, constructor_id, count(*) AS bronze_rows,
    min(points) AS min_points, max(points) AS max_points
  FROM bronze GROUP BY ALL HAVING count(*) > 1
) p
