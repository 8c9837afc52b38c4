SELECT DISTINCT shipment_id, sku
FROM shipment_skus
WHERE shipment_id IS NOT NULL AND sku IS NOT NULL
