-- uses: stocked_demands
SELECT shipment_id, sku, demand, line_count, authorized FROM stocked_demands WHERE is_backorder = 0
