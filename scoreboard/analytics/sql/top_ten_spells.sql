WITH leaders AS (
  SELECT *, dense_rank() OVER (ORDER BY m)
    - row_number() OVER (PARTITION BY constructor_id ORDER BY m) AS spell
  FROM ranking WHERE pos <= 10
)
SELECT constructor_id, min(m) AS first_m, max(m) AS last_m, count(*) AS n_months,
  min(pos) AS best_pos, count(*) FILTER (pos = 1) AS months_led
FROM leaders
WHERE constructor_id IS NOT NULL
GROUP BY constructor_id, spell
