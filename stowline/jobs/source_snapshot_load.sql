-- Flags are all 0 or 1 exactly if their bitwise or is.
WITH judged (table_name, good, copies) AS (
  SELECT
    'shipment',
    shipment_id IS NOT NULL AND order_id IS NOT NULL
      AND (is_backorder | is_drop_ship | is_cancelled | is_hold | is_temp_hold) IN (0, 1),
    n
  FROM (SELECT *, count(*) AS n FROM shipment GROUP BY ALL)
  UNION ALL
  SELECT
    'customer_order', order_id IS NOT NULL AND (is_cancelled | is_hold | is_temp_hold) IN (0, 1), n
  FROM (SELECT *, count(*) AS n FROM customer_order GROUP BY ALL)
  UNION ALL
  SELECT 'exporting_flags', shipment_id IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM exporting_flags GROUP BY ALL)
  UNION ALL
  SELECT 'shipment_lookup', shipment_id IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM shipment_lookup GROUP BY ALL)
  UNION ALL
  SELECT 'shipment_skus', shipment_id IS NOT NULL AND sku IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM shipment_skus GROUP BY ALL)
  UNION ALL
  SELECT 'order_shipment_sku', shipment_id IS NOT NULL AND sku IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM order_shipment_sku GROUP BY ALL)
  UNION ALL
  SELECT 'sku_master', sku IS NOT NULL AND (is_bits | is_drop_ship) IN (0, 1), n
  FROM (SELECT *, count(*) AS n FROM sku_master GROUP BY ALL)
  UNION ALL
  SELECT 'inventory_summary', sku IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM inventory_summary GROUP BY ALL)
  UNION ALL
  SELECT 'wh_storage_unit', true, n
  FROM (SELECT *, count(*) AS n FROM wh_storage_unit GROUP BY ALL)
  UNION ALL
  SELECT 'inventory_work_queue', sku IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM inventory_work_queue GROUP BY ALL)
  UNION ALL
  SELECT 'inventory_transaction', inventory_work_queue_id IS NOT NULL, n
  FROM (SELECT *, count(*) AS n FROM inventory_transaction GROUP BY ALL)
  UNION ALL
  SELECT 'administrators', true, n
  FROM (SELECT *, count(*) AS n FROM administrators GROUP BY ALL)
)
SELECT
  table_name,
  sum(copies)::BIGINT AS rows_read,
  sum(if(good, copies, 0))::BIGINT AS rows_loaded,
  rows_read - rows_loaded AS rows_quarantined,
  rows_read - count(*) AS repeated_rows
FROM judged
GROUP BY table_name
