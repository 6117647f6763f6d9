WITH counts AS (
  SELECT archive_name,
    CASE WHEN month_missing THEN 'missing'
         WHEN m IS NULL THEN 'unreadable'
         WHEN day(m) <> 1 THEN 'not_first_day'
         WHEN race_date IS NULL THEN 'undated'
         WHEN m <> date_trunc('month', race_date) THEN 'other_month'
         ELSE 'ok' END AS verdict,
    count(*) AS n_rows
  FROM archive GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY archive_name) AS share FROM counts
