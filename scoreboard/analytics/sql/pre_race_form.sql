SELECT race_id, e.constructor_id, e.m, points,
  g.m AS form_m, g.points_m AS form_points_m, g.mom_growth AS form_growth
FROM entries e
ASOF LEFT JOIN (FROM team_gold WHERE points_m IS NOT NULL) g
  ON e.constructor_id = g.constructor_id AND e.m > g.m
