SELECT * REPLACE (IF(points >= 0, points, NULL) AS points) FROM results
