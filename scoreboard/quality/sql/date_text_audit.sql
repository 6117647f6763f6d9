SELECT race_id, date_text,
  CASE WHEN date_text IS NULL OR date_text IN (FROM missing_tokens) THEN 'missing'
       WHEN moment IS NULL THEN 'unreadable'
       WHEN written_zone IS NULL THEN 'local'
       ELSE 'zoned' END AS verdict,
  moment AS race_date, date_trunc('month', moment)::DATE AS m, strftime(moment, '%Y-%m') AS ym,
  day(moment)::INT AS day_of_month,
  month(moment) <> month(moment - to_minutes(coalesce(
    IF(written_zone[1] = '-', -1, 1)
      * (60 * try_cast(written_zone[2:3] AS INT) + try_cast(written_zone[5:6] AS INT)),
    0))) AS other_month_in_utc
FROM (SELECT DISTINCT race_id, race_date AS date_text FROM races)
LEFT JOIN moments ON date_text = written
