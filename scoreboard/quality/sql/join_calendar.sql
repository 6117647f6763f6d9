SELECT race_id, constructor_id, points, race_date FROM results LEFT JOIN calendar USING (race_id)
