SELECT result_id, points, number FROM constructor_results LEFT JOIN numbers ON points = written
