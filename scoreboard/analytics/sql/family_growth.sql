WITH totals AS (
  SELECT coalesce(lowest, constructor_id) AS family_id, m, count(*) AS n_constructors,
    sum(points_m) AS points_m
  FROM team_gold
  LEFT JOIN (SELECT constructor_id, min(member) AS lowest FROM relatives GROUP BY ALL)
    USING (constructor_id)
  GROUP BY ALL
)
SELECT *, (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS mom_growth
FROM totals
WINDOW own AS (PARTITION BY family_id ORDER BY m)
