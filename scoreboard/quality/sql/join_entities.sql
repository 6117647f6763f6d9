SELECT race_id, constructor_id, points, constructor_name
FROM results LEFT JOIN teams USING (constructor_id)
