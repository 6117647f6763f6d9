SELECT update_id, race_id, race_date, m, constructor_id, constructor_name, points,
  IF(kind = 'score', IF(race_date IS NULL, 'undated', 'accepted'), 'ignored') AS outcome
FROM messages LEFT JOIN race_dates USING (race_id) LEFT JOIN team_names USING (constructor_id)
