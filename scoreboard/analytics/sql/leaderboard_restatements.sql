SELECT coalesce(o.ym, n.ym) AS ym, coalesce(o.constructor_id, n.constructor_id) AS constructor_id,
  o.pos AS old_pos, n.pos AS new_pos, o.points_m AS old_points_m, n.points_m AS new_points_m,
  CASE WHEN o.pos IS NULL THEN 'entered'
       WHEN n.pos IS NULL THEN 'left'
       WHEN o.pos <> n.pos THEN 'moved'
       ELSE 'rescored' END AS outcome
FROM top_ten o
FULL JOIN (FROM any_top_ten WHERE origin = 'history and feed') n
  ON o.ym = n.ym AND o.constructor_id IS NOT DISTINCT FROM n.constructor_id
WHERE o.pos IS DISTINCT FROM n.pos OR o.points_m IS DISTINCT FROM n.points_m
