-- uses: open_tasks, dock_matches
SELECT
  id AS inventory_summary_id,
  sku,
  quantity::BIGINT AS units,
  CASE
    WHEN (sku IN (SELECT sku FROM sku_master WHERE sku < 800000000000)) IS NOT TRUE
      THEN 'sku_excluded'
    WHEN (id IN (SELECT inventory_summary_id FROM wh_storage_unit)) IS NOT TRUE
      THEN 'no_storage_unit'
    WHEN NOT EXISTS (
      FROM wh_storage_unit AS holder
      WHERE holder.inventory_summary_id = stock.id AND parent_storage_unit_id <> 41179
    ) THEN 'parent_excluded'
    WHEN NOT EXISTS (
      FROM open_tasks AS task
      WHERE task.container_key = stock.container_key AND task.sku = stock.sku AND task.quantity > 0
    ) THEN 'no_open_task'
    ELSE 'unconfirmed'
  END AS reason
FROM inventory_summary AS stock
WHERE location_type_id = 11
  AND quantity > 0
  AND id NOT IN (SELECT dock_matches.inventory_summary_id FROM dock_matches)
