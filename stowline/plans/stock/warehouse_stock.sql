SELECT
  sku,
  sum(quantity) FILTER (location_type_id = 6)::BIGINT AS reno,
  sum(quantity) FILTER (location_type_id = 8)::BIGINT AS indy,
  sum(quantity) FILTER (location_type_id = 9)::BIGINT AS indy_putaway,
  sum(quantity) FILTER (location_type_id IN (1, 2, 3, 4, 7))::BIGINT AS brooklyn
FROM inventory_summary
WHERE sku IS NOT NULL AND loc_max_units <> 0 AND location_type_id IN (1, 2, 3, 4, 6, 7, 8, 9)
GROUP BY sku
