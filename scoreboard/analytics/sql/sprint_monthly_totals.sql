WITH sprints AS (
  SELECT constructor_id, m, sum(points) FILTER (points >= 0) AS sprint_points
  FROM sprint_entries GROUP BY ALL
)
SELECT constructor_id, m, points_m AS race_points, sprint_points,
  list_sum([points_m, sprint_points]) AS combined_points,
  sprint_points / nullif(combined_points, 0) AS sprint_share
FROM team_gold FULL JOIN sprints USING (constructor_id, m)
