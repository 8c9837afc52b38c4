SELECT * FROM inventory_summary WHERE location_type_id = 11 AND quantity > 0 AND sku < 800000000000
