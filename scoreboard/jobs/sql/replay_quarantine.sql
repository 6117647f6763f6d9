WITH repaired AS (
  SELECT race_id, min(try_strptime(trim(race_date, ' '), '%d/%m/%Y')) AS new_date
  FROM races ANTI JOIN race_dates USING (race_id)
  WHERE regexp_full_match(race_date, ' *\d\d/\d\d/\d{4} *') AND race_date NOT LIKE '%/0000%'
  GROUP BY ALL HAVING new_date IS NOT NULL
), enlarged AS (
  SELECT constructor_id, m, points, false AS recovered FROM silver
  UNION ALL
  SELECT constructor_id, date_trunc('month', new_date)::DATE, IF(max(points) >= 0, max(points), NULL), true
  FROM results JOIN repaired USING (race_id) GROUP BY race_id, constructor_id, new_date
), totals AS (
  SELECT constructor_id, m, sum(points) AS points_m, count(*) FILTER (recovered) AS n_recovered
  FROM enlarged GROUP BY ALL
)
SELECT constructor_id, constructor_name, m, points_m,
  (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS mom_growth, n_recovered
FROM totals LEFT JOIN team_names USING (constructor_id)
WINDOW own AS (PARTITION BY constructor_id ORDER BY m)
