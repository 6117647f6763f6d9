SELECT s.* EXCLUDE (origin),
  (SELECT count(*) FROM messages u
   WHERE kind = 'score' AND u.race_id = s.race_id
     AND u.constructor_id IS NOT DISTINCT FROM s.constructor_id) AS n_messages
FROM any_silver s WHERE origin = 'feed'
