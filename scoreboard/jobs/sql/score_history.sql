WITH counted AS (
  FROM decisions
  QUALIFY update_id = max(update_id) OVER (PARTITION BY race_id, constructor_id, issued_at)
), openers AS (
  FROM counted
  WINDOW pair AS (PARTITION BY race_id, constructor_id ORDER BY issued_at)
  QUALIFY kind IS DISTINCT FROM lag(kind) OVER pair OR points IS DISTINCT FROM lag(points) OVER pair
)
SELECT race_id, constructor_id, row_number() OVER later AS version_no, update_id, points,
  kind = 'void' AS withdrawn, issued_at AS valid_from, lead(issued_at) OVER later AS valid_to
FROM openers
WINDOW later AS (PARTITION BY race_id, constructor_id ORDER BY issued_at)
