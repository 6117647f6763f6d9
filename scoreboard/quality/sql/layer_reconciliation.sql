WITH placed AS (
  SELECT *, row_number() OVER (
    PARTITION BY race_id, constructor_id ORDER BY points DESC NULLS LAST, race_date) AS place
  FROM month_layer
)
SELECT m, count(*) AS bronze_rows,
  (SELECT count(*) FROM silver WHERE silver.m = placed.m) AS silver_rows,
  (SELECT count(*) FROM gold WHERE gold.m = placed.m) AS gold_rows,
  coalesce(sum(points), 0) AS bronze_points,
  coalesce(sum(points) FILTER (place > 1), 0) AS dropped_points,
  coalesce(sum(points) FILTER (place = 1 AND points < 0), 0) AS negative_points,
  (SELECT coalesce(sum(points_m), 0) FROM gold WHERE gold.m = placed.m) AS gold_points
FROM placed GROUP BY m
