SELECT
  sku,
  inventory AS master_inventory,
  coalesce(sum(quantity), 0)::BIGINT AS located_units,
  coalesce(inventory, 0) - located_units AS difference,
  CASE
    WHEN count(sku_master.sku) = 0 THEN 'no_master'
    WHEN count(id) = 0 THEN 'no_location'
    WHEN difference = 0 THEN 'equal'
    ELSE 'differs'
  END AS status
FROM sku_master
FULL JOIN inventory_summary USING (sku)
WHERE sku IS NOT NULL
GROUP BY sku, inventory
