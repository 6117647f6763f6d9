SELECT ym, row_number() OVER (ORDER BY ym) AS pos, 'top10_' || ym AS report_key,
  count(*) OVER () AS n_months, ym = max(ym) OVER () AS is_latest
FROM (SELECT DISTINCT ym FROM top_ten)
