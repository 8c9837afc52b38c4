-- uses: sku_description, warehouse_stock, dock_columns
-- The inventory position of each stocked SKU in both editions.
SELECT
  edition,
  sku,
  if(edition = 'original', description, description_corrected) AS description,
  inventory AS master_inventory,
  coalesce(dock_transit_to_reno, 0) AS dock_transit_to_reno,
  coalesce(reno_staging, 0) AS reno_staging,
  coalesce(reno, 0) AS reno,
  coalesce(indy_transit, 0) AS indy_transit,
  coalesce(indy_stage, 0) AS indy_stage,
  coalesce(indy, 0) AS indy,
  coalesce(indy_putaway, 0) AS indy_putaway,
  coalesce(bk_docks, 0) AS bk_docks,
  coalesce(brooklyn, 0) AS brooklyn
FROM (SELECT sku, inventory, unnest(['original', 'corrected']) AS edition FROM sku_master)
JOIN sku_description USING (sku)
LEFT JOIN warehouse_stock USING (sku)
LEFT JOIN dock_columns USING (edition, sku)
WHERE coalesce(reno, indy, indy_putaway, brooklyn, bk_docks) IS NOT NULL
