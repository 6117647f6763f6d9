SELECT m, constructor_name, points_m FROM gold
