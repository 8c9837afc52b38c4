SELECT DISTINCT location_type_id, sku, container_key AS loc, quantity
FROM inventory_summary
WHERE location_type_id IN (1, 7)
  AND sku IN (SELECT sku FROM sku_master)
  AND id IN (SELECT inventory_summary_id FROM wh_storage_unit WHERE length(loc1) > 0)
