SELECT constructor_id, m, count(*) AS n_races, sum(portion) AS share_m, avg(portion) AS mean_share
FROM (
  SELECT *, points / nullif(sum(points) OVER (PARTITION BY race_id), 0) AS portion
  FROM scored_entries
)
WHERE portion IS NOT NULL
GROUP BY ALL
