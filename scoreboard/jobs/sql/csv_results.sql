SELECT file_id, race_id, constructor_id, points FROM delivered_results
