SELECT constructor_id,
  IF(constructor_ref IN (FROM missing_tokens), NULL, constructor_ref) AS constructor_ref,
  IF(constructor_name IN (FROM missing_tokens), NULL, constructor_name) AS constructor_name,
  IF(nationality IN (FROM missing_tokens), NULL, nationality) AS nationality,
  IF(url IN (FROM missing_tokens), NULL, url) AS url
FROM constructors
