WITH debuts AS (
  SELECT constructor_id, year(min(m))::INT AS debut_season,
    count(*) OVER (PARTITION BY year(min(m))) AS cohort_size
  FROM team_gold GROUP BY constructor_id
)
SELECT debut_season, (year(m) - debut_season)::INT AS seasons_since, cohort_size,
  count(DISTINCT constructor_id) AS n_active, n_active / cohort_size AS retention,
  sum(points_m) AS total_points
FROM team_gold JOIN debuts USING (constructor_id)
GROUP BY debut_season, seasons_since, cohort_size
