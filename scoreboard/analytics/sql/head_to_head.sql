SELECT a.constructor_id AS constructor_a, b.constructor_id AS constructor_b, count(*) AS n_meetings,
  count(*) FILTER (a.points > b.points) AS a_wins, count(*) FILTER (a.points < b.points) AS b_wins,
  count(*) FILTER (a.points = b.points) AS draws,
  sum(a.points) AS a_points, sum(b.points) AS b_points, max(a.race_date) AS last_date
FROM scored_entries a JOIN scored_entries b USING (race_id)
WHERE a.constructor_id < b.constructor_id
GROUP BY ALL
