SELECT count(*) AS n_rows, count(DISTINCT m) AS n_months, min(m) AS first_m, max(m) AS last_m
FROM month_layer
