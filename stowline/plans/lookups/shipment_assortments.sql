SELECT
  shipment_id,
  CASE count(DISTINCT sku) WHEN 0 THEN 'unknown' WHEN 1 THEN 'single' ELSE 'mixed' END AS assortment
FROM order_shipment_sku
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
