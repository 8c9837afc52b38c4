SELECT sku, sum(quantity)::BIGINT AS dock_units
FROM inventory_summary
WHERE location_type_id = 11 AND sku IS NOT NULL
GROUP BY sku
ORDER BY sku
