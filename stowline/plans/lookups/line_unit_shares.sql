SELECT *, quantity / sum(quantity) OVER (PARTITION BY shipment_id) AS share
FROM shipment_skus
WHERE shipment_id IS NOT NULL AND quantity > 0
