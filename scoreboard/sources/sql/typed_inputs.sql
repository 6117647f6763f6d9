-- The input tables with their text read, as common table expressions.
missing_tokens AS (
  SELECT unnest([
    '', '\N', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
  ]) AS token
),
csv_lines AS (
  SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM (SELECT *, regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines FROM csv_files)
),
csv_fields AS (
  SELECT file_id, dataset, line_no, [
    IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(
      ',' || IF(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line),
      ',("(?:[^"]|"")*"|[^,]*)', 1)
  ] AS fields
  FROM csv_lines
  WHERE line_no = 1 OR line <> ''
),
csv_records AS (
  SELECT file_id, r.dataset, h.fields AS header,
    r.fields[list_position(h.fields, 'raceId')] AS race_text,
    r.fields[list_position(h.fields, 'constructorId')] AS constructor_text,
    r.fields[list_position(h.fields, 'date')] AS date_text,
    r.fields[list_position(h.fields, 'name')] AS name_text,
    r.fields[list_position(h.fields, 'points')] AS points_text,
    IF(regexp_full_match(race_text, ' *[+-]?[0-9]+ *'), try_cast(race_text AS BIGINT), NULL)
      AS race_id,
    IF(regexp_full_match(constructor_text, ' *[+-]?[0-9]+ *'),
       try_cast(constructor_text AS BIGINT), NULL) AS constructor_id
  FROM csv_fields r JOIN csv_fields h USING (file_id)
  WHERE h.line_no = 1 AND r.line_no > 1
),
-- Every text that is a number, with its value.
numbers AS (
  SELECT written, try_cast(trim(written, ' ') AS DOUBLE) AS number
  FROM (
    SELECT points AS written FROM constructor_results
    UNION SELECT points FROM result_updates
    UNION SELECT points FROM archive_results
    UNION SELECT points FROM sprint_results
    UNION SELECT points_text FROM csv_records
  )
  WHERE regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(number)
),
date_parts AS (
  SELECT written, unnest(regexp_extract(
    written,
    '^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d:[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)? *$',
    ['day_part', 'clock_part', 'second_part', 'zone_part']))
  FROM (
    SELECT race_date AS written FROM races
    UNION SELECT race_date FROM archive_results
    UNION SELECT m FROM archive_results
    UNION SELECT date_text FROM csv_records
  )
),
-- Every text that is a date, with its wall-clock time and its zone.
moments AS (
  SELECT written, nullif(zone_part, '') AS written_zone,
    try_cast(day_part AS DATE) + try_cast(
      coalesce(nullif(clock_part, ''), '00:00') || coalesce(nullif(second_part, ''), ':00') AS TIME
    ) AS moment
  FROM date_parts
  WHERE day_part >= '0001' AND coalesce(clock_part, '') < '24'
    AND coalesce(zone_part, '')[2:] <= '18:00' AND moment IS NOT NULL
),
results AS (
  SELECT result_id, race_id, constructor_id, number AS points
  FROM constructor_results LEFT JOIN numbers ON points = written
),
calendar AS (
  SELECT race_id, moment AS race_date,
    moment IS NULL AND coalesce(races.race_date NOT IN (FROM missing_tokens), false)
      AS unreadable_date
  FROM races LEFT JOIN moments ON races.race_date = written
),
teams AS (
  SELECT constructor_id,
    IF(constructor_name IN (FROM missing_tokens), NULL, constructor_name) AS constructor_name
  FROM constructors
),
messages AS (
  SELECT DISTINCT update_id, race_id, constructor_id, kind, number AS points, issued_at, received_at
  FROM result_updates LEFT JOIN numbers ON points = written
),
archive AS (
  SELECT race_id, raced.moment AS race_date, booked.moment::DATE AS m, constructor_id,
    IF(constructor_name IN (FROM missing_tokens), NULL, constructor_name) AS constructor_name,
    number AS points, archive_name,
    coalesce(a.race_date IN (FROM missing_tokens), true) AS date_missing,
    coalesce(a.m IN (FROM missing_tokens), true) AS month_missing
  FROM archive_results a
  LEFT JOIN moments raced ON a.race_date = raced.written
  LEFT JOIN moments booked ON a.m = booked.written
  LEFT JOIN numbers ON a.points = numbers.written
),
delivered_calendar AS (
  SELECT file_id, race_id, moment AS race_date
  FROM csv_records LEFT JOIN moments ON date_text = written
  WHERE dataset = 'races' AND list_has_all(header, ['raceId', 'date']) AND race_id IS NOT NULL
),
delivered_teams AS (
  SELECT file_id, constructor_id,
    IF(name_text IN (FROM missing_tokens), NULL, name_text) AS constructor_name
  FROM csv_records
  WHERE dataset = 'constructors' AND list_has_all(header, ['constructorId', 'name'])
    AND constructor_id IS NOT NULL
),
delivered_results AS (
  SELECT csv_records.*, number AS points
  FROM csv_records LEFT JOIN numbers ON points_text = written
  WHERE dataset = 'constructor_results'
    AND list_has_all(header, ['raceId', 'constructorId', 'points'])
)
