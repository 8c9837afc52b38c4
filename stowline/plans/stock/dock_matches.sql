-- uses: open_tasks, latest_task_transaction
-- One row per dock inventory row, eligible storage unit and confirmed task.
WITH confirmed AS (
  SELECT container_key, sku
  FROM open_tasks
  WHERE task_id IN (SELECT task_id FROM latest_task_transaction WHERE completer_known)
)
SELECT
  stock.id AS inventory_summary_id,
  holder.id AS storage_unit_id,
  coalesce(parent.name, 'IN TRANSIT') AS dock,
  sku,
  stock.quantity::BIGINT AS units
FROM inventory_summary AS stock
JOIN sku_master USING (sku)
JOIN confirmed USING (container_key, sku)
JOIN wh_storage_unit AS holder ON holder.inventory_summary_id = stock.id
LEFT JOIN wh_storage_unit AS parent ON parent.id = holder.parent_storage_unit_id
WHERE location_type_id = 11
  AND stock.quantity > 0
  AND sku < 800000000000
  AND holder.parent_storage_unit_id <> 41179
