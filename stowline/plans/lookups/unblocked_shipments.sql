SELECT shipment_id, order_id, authorized
FROM shipment
WHERE [is_backorder, is_drop_ship, is_cancelled, is_hold, is_temp_hold] = [0, 0, 0, 0, 0]
