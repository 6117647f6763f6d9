SELECT 'bronze' AS stage, 1 AS run_no, count(*) AS n_rows, sum(points) AS total_points FROM bronze
UNION ALL SELECT 'month_layer', 1, count(*), sum(points) FROM month_layer
UNION ALL SELECT 'silver', 2, count(*), sum(points) FROM silver
UNION ALL SELECT 'gold', 2, count(*), sum(points_m) FROM gold
UNION ALL SELECT 'reports', 2, count(*), sum(points_m) FROM top_ten
