-- uses: storage_walks
WITH ends AS (
  SELECT * FROM storage_walks ANTI JOIN wh_storage_unit ON id = next_id
)
SELECT
  id AS unit_id,
  CASE WHEN path IS NULL THEN 'loop' WHEN next_id IS NULL THEN 'rooted' ELSE 'broken' END AS status,
  ancestor_id AS root_id,
  (length(path) - 1)::INT AS depth,
  array_to_string(path, '/') AS id_path
FROM wh_storage_unit
LEFT JOIN ends ON ends.unit_id = id
