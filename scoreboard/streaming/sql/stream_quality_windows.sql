SELECT time_bucket(INTERVAL 6 HOUR, issued_at) - to_hours(back) AS window_start,
  window_start + INTERVAL 24 HOUR AS window_end,
  count(*) AS n_messages,
  count(*) FILTER (kind = 'score') AS n_scores,
  count(*) FILTER (kind = 'score' AND coalesce(points < 0, true)) AS n_bad_points,
  count(*) FILTER (race_id IS NULL OR constructor_id IS NULL) AS n_missing_ids,
  count(*) FILTER (received_at > issued_at + INTERVAL 1 HOUR) AS n_delayed
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM messages WHERE issued_at IS NOT NULL)
GROUP BY window_start
