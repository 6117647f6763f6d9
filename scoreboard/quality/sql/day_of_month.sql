SELECT race_id, constructor_id, m, day(m)::INT AS day_of_month FROM archive
