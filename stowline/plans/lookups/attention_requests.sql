SELECT shipment_id, 'review' AS request FROM exporting_flags WHERE work_type_id = 38
UNION ALL
SELECT shipment_id, 'requeue'
FROM shipment
WHERE list_contains(requeue_requests, {requeue: 1, requeue_processed: 0})
