SELECT sku, count(DISTINCT shipment_id) AS shipments
FROM shipment_skus
WHERE sku IS NOT NULL
GROUP BY sku
