WITH seasons AS (
  SELECT year(m)::INT AS season, constructor_id, constructor_name, sum(points) AS season_points,
    count(*) AS n_races, count(*) FILTER (points > 0 AND points = best) AS n_wins
  FROM (SELECT *, max(points) OVER (PARTITION BY race_id) AS best FROM entries)
  GROUP BY ALL
)
SELECT season, constructor_id, constructor_name,
  row_number() OVER (
    PARTITION BY season ORDER BY season_points DESC NULLS LAST, n_wins DESC, constructor_id) AS pos,
  season_points, n_races, n_wins,
  max(season_points) OVER (PARTITION BY season) - season_points AS gap_to_leader
FROM seasons
