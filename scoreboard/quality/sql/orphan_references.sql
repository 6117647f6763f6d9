SELECT DISTINCT result_id, race_id, constructor_id,
  CASE WHEN race_id IS NULL THEN 'null_id'
       WHEN race_id NOT IN (SELECT race_id FROM races) THEN 'unknown'
       WHEN race_id NOT IN (SELECT race_id FROM race_dates) THEN 'no_date' END AS race_problem,
  CASE WHEN constructor_id IS NULL THEN 'null_id'
       WHEN constructor_id NOT IN (SELECT constructor_id FROM teams) THEN 'unknown'
       WHEN constructor_id IN (SELECT constructor_id FROM team_names WHERE constructor_name IS NULL)
         THEN 'no_name' END AS constructor_problem
FROM results
WHERE race_problem IS NOT NULL OR constructor_problem IS NOT NULL
