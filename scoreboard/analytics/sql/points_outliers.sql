WITH fences AS (
  SELECT year(m)::INT AS season,
    quantile_cont(points, 0.25) AS q1, quantile_cont(points, 0.75) AS q3
  FROM silver WHERE points > 0 GROUP BY ALL
)
SELECT race_id, constructor_id, season, points, q3 + 3 * (q3 - q1) AS upper_fence
FROM silver JOIN fences ON year(m) = season
WHERE points > upper_fence
