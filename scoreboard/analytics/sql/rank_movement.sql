WITH months AS (
  SELECT m, lag(m) OVER (ORDER BY m) AS prev_m FROM (SELECT DISTINCT m FROM gold)
)
SELECT r.m, r.constructor_id, r.points_m, r.pos, p.pos AS prev_pos, p.pos - r.pos AS places_gained
FROM ranking r
JOIN months USING (m)
LEFT JOIN ranking p ON p.m = prev_m AND p.constructor_id IS NOT DISTINCT FROM r.constructor_id
