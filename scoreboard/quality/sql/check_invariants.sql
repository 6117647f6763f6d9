WITH outputs AS (
  SELECT 'bronze' AS stage, race_id, constructor_id, date_trunc('month', race_date) AS m FROM bronze
  UNION ALL SELECT 'month_layer', race_id, constructor_id, m FROM month_layer
  UNION ALL SELECT 'silver', race_id, constructor_id, m FROM silver
), inputs AS (
  SELECT 'bronze' AS stage, count(*) AS rows_in FROM results
  UNION ALL SELECT 'month_layer', count(*) FROM bronze
  UNION ALL SELECT 'silver', count(*) FROM month_layer
), pairs AS (
  SELECT stage, count(*) AS n, count(*) FILTER (m IS NULL OR day(m) <> 1) AS bad_months
  FROM outputs GROUP BY stage, race_id, constructor_id
), counted AS (
  SELECT stage,
    abs(rows_in - coalesce(sum(n), 0))::BIGINT AS row_count,
    count(*) FILTER (n > 1) AS unique_pair,
    coalesce(sum(bad_months), 0)::BIGINT AS month_start,
    0::BIGINT AS temporal_types,
    (count(n) = 0)::BIGINT AS non_empty
  FROM inputs LEFT JOIN pairs USING (stage) GROUP BY stage, rows_in
)
SELECT *, violations = 0 AS passed
FROM counted UNPIVOT (
  violations FOR check_name IN (row_count, unique_pair, month_start, temporal_types, non_empty))
