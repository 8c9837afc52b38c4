SELECT id, container_key || '/' || sku AS label FROM inventory_summary
