WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY constructor_id ORDER BY race_date, race_id) AS race_no
  FROM entries
), runs AS (
  SELECT *, race_no - row_number() OVER (PARTITION BY constructor_id ORDER BY race_no) AS run
  FROM numbered WHERE points > 0
)
SELECT constructor_id, count(*) OVER (PARTITION BY constructor_id) AS n_streaks,
  count(*) AS n_races, sum(points) AS streak_points,
  arg_min(race_id, race_no) AS first_race_id, arg_max(race_id, race_no) AS last_race_id
FROM runs
GROUP BY constructor_id, run
QUALIFY row_number() OVER (PARTITION BY constructor_id ORDER BY count(*) DESC, run) = 1
