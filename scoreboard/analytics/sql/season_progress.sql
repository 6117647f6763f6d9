WITH progress AS (
  SELECT months.m, constructor_id, sum(points_m) AS points_to_date
  FROM (SELECT DISTINCT m FROM team_gold) months
  JOIN team_gold g ON year(g.m) = year(months.m) AND g.m <= months.m
  GROUP BY ALL
)
SELECT *,
  row_number() OVER (PARTITION BY m ORDER BY points_to_date DESC NULLS LAST, constructor_id) AS pos,
  max(points_to_date) OVER (PARTITION BY m) - points_to_date AS gap_to_leader
FROM progress
