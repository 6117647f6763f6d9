WITH records AS (
  SELECT file_id, r.dataset, r.line_no, line, r.fields, h.fields AS header,
    r.fields[list_position(header, 'raceId')] AS race_text,
    r.fields[list_position(header, 'constructorId')] AS constructor_text,
    r.fields[list_position(header, 'date')] AS date_text,
    r.fields[list_position(header, 'points')] AS points_text
  FROM csv_fields r JOIN csv_lines USING (file_id, line_no) JOIN csv_fields h USING (file_id)
  WHERE h.line_no = 1 AND r.line_no > 1 AND list_has_all(h.fields, CASE r.dataset
    WHEN 'races' THEN ['raceId', 'date']
    WHEN 'constructors' THEN ['constructorId', 'name']
    WHEN 'constructor_results' THEN ['raceId', 'constructorId', 'points'] END)
), judged AS (
  SELECT file_id, dataset, line_no, CASE
    WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))*') THEN 'broken_quoting'
    WHEN len(fields) < len(header) THEN 'too_few_fields'
    WHEN len(fields) > len(header) THEN 'too_many_fields'
    WHEN dataset <> 'constructors' AND NOT (regexp_full_match(race_text, ' *[+-]?[0-9]+ *')
      AND try_cast(race_text AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN dataset <> 'races' AND NOT (regexp_full_match(constructor_text, ' *[+-]?[0-9]+ *')
      AND try_cast(constructor_text AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN dataset = 'races'
      AND date_text NOT IN (FROM missing_tokens UNION SELECT written FROM moments) THEN 'bad_value'
    WHEN dataset = 'constructor_results'
      AND points_text NOT IN (FROM missing_tokens UNION SELECT written FROM numbers) THEN 'bad_value'
    END AS reason,
    line AS line_text
  FROM records
)
FROM judged WHERE reason IS NOT NULL
