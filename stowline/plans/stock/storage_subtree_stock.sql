-- uses: storage_walks
WITH holdings AS (
  SELECT ancestor_id, inventory_summary_id, count(*) AS holders
  FROM storage_walks
  JOIN wh_storage_unit ON id = unit_id
  WHERE ancestor_id IN (SELECT parent_storage_unit_id FROM wh_storage_unit)
  GROUP BY ancestor_id, inventory_summary_id
)
SELECT
  ancestor_id AS unit_id,
  sum(holders)::BIGINT AS storage_units,
  count(id) AS inventory_rows,
  coalesce(sum(quantity), 0)::BIGINT AS units
FROM holdings
LEFT JOIN inventory_summary ON id = inventory_summary_id
GROUP BY ancestor_id
