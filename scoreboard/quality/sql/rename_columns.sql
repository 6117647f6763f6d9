SELECT file_id, race_text AS race_id, constructor_text AS constructor_id, points_text AS points
FROM delivered_results
