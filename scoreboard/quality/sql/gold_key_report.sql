SELECT gold_table, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
  count(*) FILTER (n > 1) AS split_keys,
  count(DISTINCT m) AS n_months, min(m) AS first_m, max(m) AS last_m
FROM (VALUES ('main', 'history'), ('archive', 'archive')) golds (gold_table, origin)
LEFT JOIN (SELECT origin, constructor_id, m, count(*) AS n FROM any_totals GROUP BY ALL)
  USING (origin)
GROUP BY gold_table
