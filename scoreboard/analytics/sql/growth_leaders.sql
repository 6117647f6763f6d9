SELECT m, direction,
  row_number() OVER (PARTITION BY m, direction ORDER BY sense * mom_growth DESC, constructor_id)
    AS pos,
  constructor_id, constructor_name, points_m, mom_growth
FROM team_gold
JOIN (VALUES ('up', 1), ('down', -1)) directions (direction, sense) ON sign(mom_growth) = sense
QUALIFY pos <= 10
