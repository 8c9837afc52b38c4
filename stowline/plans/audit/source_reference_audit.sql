WITH links (link, value, found) AS (
  SELECT 'shipment.order_id', order_id, order_id IN (SELECT order_id FROM customer_order)
  FROM shipment
  UNION ALL
  SELECT link || '.shipment_id', shipment_id, shipment_id IN (SELECT shipment_id FROM shipment)
  FROM (
    SELECT 'exporting_flags' AS link, shipment_id FROM exporting_flags
    UNION ALL SELECT 'shipment_lookup', shipment_id FROM shipment_lookup
    UNION ALL SELECT 'shipment_skus', shipment_id FROM shipment_skus
    UNION ALL SELECT 'order_shipment_sku', shipment_id FROM order_shipment_sku
  )
  UNION ALL
  SELECT link || '.sku', sku, sku IN (SELECT sku FROM sku_master)
  FROM (
    SELECT 'shipment_skus' AS link, sku FROM shipment_skus
    UNION ALL SELECT 'order_shipment_sku', sku FROM order_shipment_sku
    UNION ALL SELECT 'inventory_summary', sku FROM inventory_summary
    UNION ALL SELECT 'inventory_work_queue', sku FROM inventory_work_queue
  )
  UNION ALL
  SELECT
    'wh_storage_unit.inventory_summary_id',
    inventory_summary_id,
    inventory_summary_id IN (SELECT id FROM inventory_summary)
  FROM wh_storage_unit
  UNION ALL
  SELECT
    'wh_storage_unit.parent_storage_unit_id',
    parent_storage_unit_id,
    parent_storage_unit_id IN (SELECT id FROM wh_storage_unit)
  FROM wh_storage_unit
  UNION ALL
  SELECT
    'inventory_transaction.inventory_work_queue_id',
    inventory_work_queue_id,
    inventory_work_queue_id IN (SELECT id FROM inventory_work_queue)
  FROM inventory_transaction
  UNION ALL
  SELECT 'inventory_transaction.' || link, admin_id, admin_id IN (SELECT id FROM administrators)
  FROM inventory_transaction
  UNPIVOT INCLUDE NULLS (admin_id FOR link IN (created_admin_id, completed_admin_id))
)
SELECT
  link,
  count(*) AS total_rows,
  count(*) - count(value) AS null_rows,
  count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
  count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM links
GROUP BY link
