SELECT race_id, constructor_id, points FROM results
