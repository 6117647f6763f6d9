SELECT race_id, race_date, m, constructor_id, constructor_name, points,
  CASE WHEN race_date IS NULL AND NOT date_missing THEN 'unreadable_date'
       WHEN month_missing THEN 'missing_month'
       WHEN m IS NULL THEN 'unreadable_month'
       WHEN day(m) <> 1 THEN 'month_not_first_day' END AS reason
FROM archive
