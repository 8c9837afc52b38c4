SELECT
  sku,
  sum(quantity) FILTER (location_type_id = 9)::BIGINT AS indy_putaway,
  sum(quantity) FILTER (location_type_id = 11)::BIGINT AS dock_units
FROM inventory_summary
WHERE sku IS NOT NULL AND (location_type_id = 11 OR location_type_id = 9 AND loc_max_units <> 0)
GROUP BY sku
HAVING indy_putaway <> 0 OR dock_units <> 0
