SELECT shipment_id, priority_code, order_id, date_created
FROM exporting_flags
JOIN shipment USING (shipment_id)
JOIN customer_order USING (order_id)
WHERE work_type_id = 38
