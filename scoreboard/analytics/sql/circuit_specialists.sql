WITH records AS (
  SELECT circuit_id, constructor_id, constructor_name, count(*) AS n_races,
    sum(points) / count(*) AS mean_points
  FROM scored_entries
  JOIN (SELECT race_id, min(circuit_id) AS circuit_id FROM races GROUP BY race_id) USING (race_id)
  WHERE circuit_id IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT circuit_id,
  row_number() OVER (PARTITION BY circuit_id ORDER BY mean_points DESC, constructor_id) AS pos,
  IF(circuit_name IN (FROM missing_tokens), NULL, circuit_name) AS circuit_name,
  IF(country IN (FROM missing_tokens), NULL, country) AS country,
  constructor_id, constructor_name, n_races, mean_points
FROM records LEFT JOIN circuits USING (circuit_id)
QUALIFY pos <= 3
