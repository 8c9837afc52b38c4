-- uses: pending_shipments
SELECT *
FROM pending_shipments
WHERE shipment_id IN (
  SELECT shipment_id
  FROM (SELECT shipment_id, unnest(requeue_requests) AS request FROM shipment)
  WHERE request.requeue = 1 AND request.requeue_processed = 0
)
