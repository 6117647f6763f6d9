SELECT points AS points_text, n_rows, number AS parsed, IF(number >= 0, number, NULL) AS cleaned,
  CASE WHEN points IS NULL OR points IN (FROM missing_tokens) THEN 'missing'
       WHEN number IS NULL THEN 'unreadable'
       WHEN number < 0 THEN 'negative'
       ELSE 'valid' END AS verdict
FROM (SELECT points, count(*) AS n_rows FROM constructor_results GROUP BY points)
LEFT JOIN numbers ON points = written
