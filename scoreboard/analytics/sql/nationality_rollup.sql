WITH nationalities AS (
  SELECT constructor_id, min(lower(trim(nationality, ' '))) AS nationality
  FROM constructors WHERE nationality NOT IN (FROM missing_tokens) GROUP BY constructor_id
)
SELECT ['detail', 'nationality', 'decade', 'total'][grouping(nationality, "decade") + 1] AS grain,
  nationality, "decade", count(*) AS n_results, count(DISTINCT constructor_id) AS n_constructors,
  sum(points) AS total_points
FROM (SELECT *, (year(m) // 10 * 10)::INT AS "decade" FROM entries)
LEFT JOIN nationalities USING (constructor_id)
GROUP BY CUBE (nationality, "decade")
HAVING count(*) > 0
