WITH required (dataset, wanted) AS (
  VALUES ('races', ['date', 'raceId']),
         ('constructors', ['constructorId', 'name']),
         ('constructor_results', ['constructorId', 'points', 'raceId'])
), delivered AS (
  SELECT file_id, dataset, any_value(fields) FILTER (line_no = 1) AS header,
    count(*) - 1 AS n_records
  FROM csv_fields GROUP BY ALL
)
SELECT file_id, dataset,
  array_to_string([name FOR name IN wanted IF NOT list_contains(header, name)], ',')
    AS missing_columns,
  n_records, missing_columns = '' AS passed
FROM delivered JOIN required USING (dataset)
