-- Every fiftieth vector against all others, by brute force.
WITH components AS (
  SELECT vec_id,
         generate_subscripts(embedding, 1) AS place,
         floor(256 * unnest(embedding)::DOUBLE) AS x
  FROM embeddings
), usable AS (
  SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), vectors AS (
  SELECT * FROM components JOIN usable USING (vec_id)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.place = c.place AND q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
  GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
