-- Classes under 85% similarity of four-word shingles, by counting every shared shingle.
WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id,
         concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
  FROM words
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY ALL
), links AS (
  SELECT a, b
  FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reach AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
