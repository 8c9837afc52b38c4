SELECT sku, count(*) AS location_types, sum(part)::BIGINT AS units, max(part)::BIGINT AS largest
FROM (SELECT sku, location_type_id, sum(quantity) AS part FROM inventory_summary GROUP BY ALL)
GROUP BY sku
