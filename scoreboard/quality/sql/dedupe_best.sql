SELECT race_id, race_date, constructor_id, constructor_name, points, m
FROM any_best WHERE origin = 'history'
