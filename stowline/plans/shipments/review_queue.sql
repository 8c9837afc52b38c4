-- Pending (is_backorder 0) and back-ordered (is_backorder 1) shipments.
SELECT shipment_id, authorized, is_backorder, requeue_requests
FROM shipment
WHERE is_backorder IN (0, 1)
  AND [is_drop_ship, is_cancelled, is_hold, is_temp_hold] = [0, 0, 0, 0]
  AND coalesce(imported_date, shipped_date) IS NULL
  AND shipment_id IN (SELECT shipment_id FROM exporting_flags WHERE work_type_id = 38)
  AND shipment_id IN (SELECT shipment_id FROM shipment_lookup)
  AND order_id IN (
    SELECT order_id
    FROM customer_order
    WHERE [is_cancelled, is_hold, is_temp_hold] = [0, 0, 0]
      AND date_created > TIMESTAMP '2024-01-09 12:00:00'
  )
