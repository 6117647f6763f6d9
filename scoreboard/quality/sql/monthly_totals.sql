SELECT constructor_id, m, points_m, constructor_name FROM gold
