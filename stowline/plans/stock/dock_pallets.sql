-- uses: open_tasks
SELECT sku, sum(stock.quantity)::BIGINT AS units, count(*) AS pallets
FROM inventory_summary AS stock
JOIN open_tasks USING (container_key, sku)
SEMI JOIN wh_storage_unit ON inventory_summary_id = stock.id AND parent_storage_unit_id = 384698
WHERE location_type_id = 11 AND loc_max_units > 0 AND sku < 800000000000
GROUP BY sku
