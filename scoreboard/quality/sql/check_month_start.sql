SELECT 'month_start' AS check_name, count(*) AS violations, count(*) = 0 AS passed
FROM bronze WHERE race_date IS NULL
