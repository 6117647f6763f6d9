WITH listed AS (
  SELECT race_id, date_trunc('month', min(race_date))::DATE AS counted_m,
    date_trunc('month', max(race_date))::DATE AS latest_m
  FROM calendar GROUP BY race_id
)
SELECT race_id, counted_m, latest_m, count(m) AS n_results,
  coalesce(sum(points), 0) AS points_at_stake
FROM listed LEFT JOIN silver USING (race_id)
WHERE counted_m < latest_m
GROUP BY ALL
