WITH RECURSIVE worded AS (
  SELECT
    doc_id,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+'
    ) AS words
  FROM documents
),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
),
shingles AS (
  SELECT DISTINCT
    doc_id,
    concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
  FROM placed
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
overlap AS (
  SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
  FROM shingles AS one JOIN shingles AS other USING (shingle)
  GROUP BY ALL
),
links AS (
  SELECT a, b
  FROM overlap JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
  WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reached (doc_id, target) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
