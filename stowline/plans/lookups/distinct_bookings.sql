SELECT sku, container_key, quantity FROM inventory_summary GROUP BY ALL
