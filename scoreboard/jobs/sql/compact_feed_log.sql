SELECT date_trunc('month', received_at)::DATE AS received_m, count(*) AS rows_before,
  count(DISTINCT update_id) AS rows_after, count(DISTINCT race_id) AS n_races,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM result_updates
GROUP BY ALL
