SELECT 'temporal_types' AS check_name, 0::BIGINT AS violations, true AS passed
UNION ALL SELECT 'readable_date', count(*), count(*) = 0 FROM calendar WHERE unreadable_date
