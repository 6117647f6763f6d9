SELECT constructor_id, min(member) AS family_id, count(*) AS family_size,
  sum(points) AS family_points
FROM relatives
LEFT JOIN (SELECT constructor_id AS member, sum(points_m) AS points FROM gold GROUP BY ALL)
  USING (member)
GROUP BY constructor_id
