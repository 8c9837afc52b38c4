SELECT shipment_id, work_type, priority_code, authorized
FROM exporting_flags
JOIN shipment USING (shipment_id)
WHERE list_contains(requeue_requests, {requeue: 1, requeue_processed: 0})
