WITH starts AS (
  SELECT *, year(m)::INT AS season FROM sprint_entries
), causes AS (
  SELECT constructor_id, season, status_id
  FROM starts WHERE finish_position IS NULL AND status_id IS NOT NULL
  GROUP BY constructor_id, season, status_id
  QUALIFY row_number() OVER (
    PARTITION BY constructor_id, season ORDER BY count(*) DESC, status_id) = 1
)
SELECT constructor_id, season, count(*) AS n_starts,
  count(*) - count(finish_position) AS n_retired, n_retired / n_starts AS retirement_rate,
  status_text AS top_cause, avg(grid - finish_position) FILTER (grid > 0) AS mean_places_gained
FROM starts
LEFT JOIN (FROM causes JOIN finish_statuses USING (status_id)) USING (constructor_id, season)
GROUP BY constructor_id, season, status_text
