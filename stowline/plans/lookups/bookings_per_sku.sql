SELECT sku, count(*) AS bookings, count(container_key) AS labelled
FROM inventory_summary
GROUP BY sku
