SELECT constructor_id, m, points_m, mom_growth FROM gold
