SELECT location_type_id, sum(quantity)::BIGINT AS units FROM inventory_summary GROUP BY ALL
