-- Each unit with itself and each of its different ancestors, and the path down from there.
WITH RECURSIVE walk AS (
  SELECT id AS unit_id, id AS ancestor_id, parent_storage_unit_id AS next_id, [id] AS path
  FROM wh_storage_unit
  UNION ALL
  SELECT unit_id, id, parent_storage_unit_id, list_prepend(id, path)
  FROM walk
  JOIN wh_storage_unit ON id = next_id
  WHERE NOT list_contains(path, id)
)
SELECT * FROM walk
