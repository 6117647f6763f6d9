WITH marked AS (
  SELECT *, issued_at > INTERVAL 30 MINUTE
    + lag(issued_at) OVER (PARTITION BY race_id ORDER BY issued_at) AS opens
  FROM messages WHERE race_id IS NOT NULL AND issued_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY race_id ORDER BY issued_at) AS session_no
  FROM marked
)
SELECT race_id, min(issued_at) AS first_issued, max(issued_at) AS last_issued,
  count(*) AS n_messages, count(DISTINCT constructor_id) AS n_constructors,
  count(*) FILTER (kind = 'void') AS n_voids
FROM numbered GROUP BY race_id, session_no
