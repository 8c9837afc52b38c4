-- uses: review_queue
SELECT shipment_id, sku_class, count(DISTINCT sku) AS n_skus
FROM review_queue
JOIN shipment_skus USING (shipment_id)
JOIN sku_master USING (sku)
WHERE is_backorder = 0 AND sku_class IN ('CORPORATE', 'CS_COMPONENT')
GROUP BY shipment_id, sku_class
