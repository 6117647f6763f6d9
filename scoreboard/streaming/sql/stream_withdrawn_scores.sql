SELECT v.update_id AS void_id, s.update_id AS score_id, race_id, constructor_id, s.points,
  s.issued_at AS scored_at, v.issued_at AS voided_at
FROM decisions v JOIN decisions s USING (race_id, constructor_id)
WHERE v.kind = 'void' AND s.kind = 'score'
  AND s.issued_at BETWEEN v.issued_at - INTERVAL 7 DAY AND v.issued_at
