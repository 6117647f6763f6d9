-- The layers, built the long way from every joined row, as common table expressions.
bronze AS (
  SELECT race_id, race_date, constructor_id, constructor_name, points
  FROM results LEFT JOIN calendar USING (race_id) LEFT JOIN teams USING (constructor_id)
),
month_layer AS (
  SELECT *, date_trunc('month', race_date)::DATE AS m FROM bronze WHERE race_date IS NOT NULL
),
late_bronze AS (
  SELECT race_id, race_date, constructor_id, constructor_name, points
  FROM messages LEFT JOIN calendar USING (race_id) LEFT JOIN teams USING (constructor_id)
  WHERE kind = 'score'
),
-- The same rules apply to several sets of results, which `origin` tells apart.
any_bronze AS (
  SELECT 'history' AS origin, * FROM bronze
  UNION ALL SELECT 'feed', * FROM late_bronze
  UNION ALL SELECT 'history and feed', * FROM (FROM bronze UNION ALL FROM late_bronze)
  UNION ALL
  SELECT 'files', race_id, race_date, constructor_id, constructor_name, points
  FROM delivered_results
  LEFT JOIN delivered_calendar USING (race_id)
  LEFT JOIN delivered_teams USING (constructor_id)
),
any_best AS (
  SELECT origin, race_id, race_date, date_trunc('month', race_date)::DATE AS m, constructor_id,
    constructor_name, points
  FROM any_bronze
  WHERE race_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY origin, race_id, constructor_id
    ORDER BY points DESC NULLS LAST, race_date, constructor_name NULLS LAST) = 1
),
any_silver AS (
  SELECT * REPLACE (IF(points >= 0, points, NULL) AS points) FROM any_best
),
silver AS (
  SELECT * EXCLUDE (origin) FROM any_silver WHERE origin = 'history'
),
race_dates AS (
  SELECT race_id, min(race_date) AS race_date, date_trunc('month', min(race_date))::DATE AS m
  FROM calendar WHERE race_date IS NOT NULL GROUP BY race_id
),
team_names AS (
  SELECT constructor_id, min(constructor_name) AS constructor_name FROM teams GROUP BY ALL
),
decisions AS (
  SELECT * REPLACE (IF(kind = 'score' AND points >= 0, points, NULL) AS points)
  FROM messages
  WHERE kind IN ('score', 'void')
    AND race_id IS NOT NULL AND constructor_id IS NOT NULL AND issued_at IS NOT NULL
),
last_decisions AS (
  FROM decisions
  QUALIFY row_number() OVER (
    PARTITION BY race_id, constructor_id ORDER BY issued_at DESC, update_id DESC) = 1
),
corrected_silver AS (
  SELECT *, NULL::BIGINT AS update_id
  FROM silver ANTI JOIN last_decisions USING (race_id, constructor_id)
  UNION ALL
  SELECT race_id, race_date, m, constructor_id, constructor_name, points, update_id
  FROM last_decisions JOIN race_dates USING (race_id) LEFT JOIN team_names USING (constructor_id)
  WHERE kind = 'score'
),
clean_archive AS (
  SELECT race_id, race_date, m, constructor_id, constructor_name,
    IF(a.points >= 0, a.points, NULL) AS points
  FROM archive a
  WHERE day(m) = 1 AND (race_date IS NOT NULL OR date_missing)
  QUALIFY row_number() OVER (
    PARTITION BY race_id, constructor_id
    ORDER BY a.points DESC NULLS LAST, race_date NULLS LAST, constructor_name NULLS LAST, m) = 1
),
any_totals AS (
  SELECT origin, constructor_id, constructor_name, m, sum(points) AS points_m
  FROM (
    FROM any_silver
    UNION ALL SELECT 'corrected', * EXCLUDE (update_id) FROM corrected_silver
    UNION ALL SELECT 'archive', * FROM clean_archive
  )
  GROUP BY ALL
),
any_gold AS (
  SELECT *, (points_m - lag(points_m) OVER own) / nullif(lag(points_m) OVER own, 0) AS mom_growth
  FROM any_totals
  WINDOW own AS (PARTITION BY origin, constructor_id ORDER BY m, constructor_name NULLS LAST)
),
gold AS (
  SELECT * EXCLUDE (origin) FROM any_gold WHERE origin = 'history'
),
any_ranking AS (
  SELECT *, row_number() OVER (
    PARTITION BY origin, m ORDER BY points_m DESC NULLS LAST, constructor_id NULLS LAST) AS pos
  FROM any_gold
),
ranking AS (
  SELECT * EXCLUDE (origin) FROM any_ranking WHERE origin = 'history'
),
any_top_ten AS (
  SELECT origin, strftime(m, '%Y-%m') AS ym, pos, constructor_id, constructor_name, points_m,
    mom_growth
  FROM any_ranking WHERE pos <= 10
),
top_ten AS (
  SELECT * EXCLUDE (origin) FROM any_top_ten WHERE origin = 'history'
),
entries AS (
  FROM silver WHERE constructor_id IS NOT NULL
),
scored_entries AS (
  FROM entries WHERE points IS NOT NULL
),
team_gold AS (
  FROM gold WHERE constructor_id IS NOT NULL
),
-- Each constructor with every member of its family, itself included.
relatives AS (
  WITH RECURSIVE links AS (
    SELECT constructor_id, 'page ' || url AS link FROM constructors
    WHERE url NOT IN (FROM missing_tokens) AND trim(url, ' ') <> ''
    UNION
    SELECT constructor_id, 'name ' || lower(trim(constructor_name, ' ')) FROM teams
    WHERE trim(constructor_name, ' ') <> ''
  ), neighbours AS (
    SELECT DISTINCT a.constructor_id AS member, b.constructor_id AS neighbour
    FROM links a JOIN links b USING (link)
  ), reached (constructor_id, member) AS (
    SELECT DISTINCT constructor_id, constructor_id FROM constructors
    UNION
    SELECT constructor_id, neighbour FROM reached JOIN neighbours USING (member)
  )
  FROM reached
),
sprint_entries AS (
  SELECT * EXCLUDE (points, number), number AS points
  FROM (
    FROM sprint_results LEFT JOIN numbers ON points = written
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (
      PARTITION BY race_id, driver_id ORDER BY number DESC NULLS LAST, sprint_result_id) = 1
  ) JOIN race_dates USING (race_id)
  WHERE constructor_id IS NOT NULL
)
