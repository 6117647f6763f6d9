SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
  count(*) FILTER (n > 1) AS split_keys
FROM (SELECT count(*) AS n FROM bronze GROUP BY race_id, constructor_id)
