SELECT shipment_id, count(DISTINCT sku) AS n_skus, sum(quantity)::BIGINT AS units
FROM shipment_skus
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
