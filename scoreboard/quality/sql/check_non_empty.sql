SELECT 'non_empty' AS check_name, (count(*) = 0)::BIGINT AS violations, count(*) > 0 AS passed
FROM gold
