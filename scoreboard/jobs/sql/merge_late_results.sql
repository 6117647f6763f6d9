SELECT merged.* EXCLUDE (origin),
  CASE WHEN built.race_id IS NULL THEN 'inserted'
       WHEN built.points IS DISTINCT FROM merged.points THEN 'updated'
       ELSE 'unchanged' END AS outcome
FROM any_silver merged
LEFT JOIN silver built
  ON built.race_id = merged.race_id
  AND built.constructor_id IS NOT DISTINCT FROM merged.constructor_id
WHERE origin = 'history and feed'
