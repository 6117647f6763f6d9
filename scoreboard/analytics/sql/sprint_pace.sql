WITH timed AS (
  SELECT race_id, constructor_id, m, regexp_split_to_array(fastest_lap_time, '[:.]') AS parts,
    60000 * try_cast(parts[1] AS BIGINT) + 1000 * try_cast(parts[2] AS BIGINT)
      + try_cast(parts[3] AS BIGINT) AS ms
  FROM sprint_results JOIN race_dates USING (race_id)
  WHERE constructor_id IS NOT NULL AND regexp_full_match(fastest_lap_time, '\d\d?:[0-5]\d\.\d{3}')
), laps AS (
  SELECT constructor_id, m, min(ms) AS lap,
    min(ms) / min(min(ms)) OVER (PARTITION BY race_id) AS ratio
  FROM timed WHERE ms > 0 GROUP BY race_id, constructor_id, m
)
SELECT constructor_id, year(m)::INT AS season, count(*) AS n_races,
  count(*) FILTER (ratio = 1) AS n_fastest, median(ratio) AS median_ratio, min(lap) AS best_lap_ms
FROM laps GROUP BY ALL
