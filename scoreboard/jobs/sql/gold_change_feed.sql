-- A constructor's whole history is rebuilt for every day with a decision, and for the day before.
WITH moments_seen AS (
  SELECT DISTINCT constructor_id, received_at::DATE AS received_day, days_back
  FROM decisions, (VALUES (0), (1)) AS t (days_back)
), in_force AS (
  FROM moments_seen JOIN decisions USING (constructor_id)
  WHERE received_at::DATE <= received_day - days_back
  QUALIFY row_number() OVER (
    PARTITION BY received_day, days_back, race_id, constructor_id
    ORDER BY issued_at DESC, update_id DESC) = 1
), totals AS (
  SELECT constructor_id, received_day, days_back, m, sum(points) AS points_m
  FROM (
    SELECT constructor_id, received_day, days_back, m, points
    FROM (FROM moments_seen JOIN silver USING (constructor_id))
    ANTI JOIN in_force USING (constructor_id, received_day, days_back, race_id)
    UNION ALL
    SELECT constructor_id, received_day, days_back, m, points
    FROM in_force JOIN race_dates USING (race_id) WHERE kind = 'score'
  )
  GROUP BY ALL
), states AS (
  SELECT *, (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS growth
  FROM totals
  WINDOW own AS (PARTITION BY constructor_id, received_day, days_back ORDER BY m)
)
SELECT received_day, constructor_id, m,
  CASE WHEN a.days_back IS NULL THEN 'insert' WHEN b.days_back IS NULL THEN 'delete' ELSE 'update' END
    AS change_kind,
  a.points_m AS old_points_m, b.points_m AS new_points_m, a.growth AS old_growth, b.growth AS new_growth
FROM (FROM states WHERE days_back = 1) a
FULL JOIN (FROM states WHERE days_back = 0) b USING (received_day, constructor_id, m)
WHERE change_kind <> 'update'
  OR (a.points_m IS NULL) <> (b.points_m IS NULL) OR abs(a.points_m - b.points_m) > 1e-9
  OR (a.growth IS NULL) <> (b.growth IS NULL) OR abs(a.growth - b.growth) > 1e-9
