WITH best AS (
  SELECT l_orderkey, l_suppkey, max(l_quantity) FILTER (isfinite(l_quantity)) AS score
  FROM lineitem GROUP BY ALL
), totals AS (
  SELECT strftime(o_orderdate, '%Y-%m') AS ym, l_suppkey AS entity_id, s_name AS entity_name,
    sum(score) FILTER (score >= 0) AS total
  FROM best JOIN orders ON l_orderkey = o_orderkey LEFT JOIN supplier ON l_suppkey = s_suppkey
  WHERE o_orderdate IS NOT NULL
  GROUP BY ALL
)
SELECT ym,
  row_number() OVER (PARTITION BY ym ORDER BY total DESC NULLS LAST, entity_id NULLS LAST) AS pos,
  entity_id, entity_name, total,
  (total - lag(total) OVER own) / nullif(lag(total) OVER own, 0) AS growth
FROM totals
WINDOW own AS (PARTITION BY entity_id ORDER BY ym)
QUALIFY pos <= 10
