-- uses: review_queue, shelf_stock
SELECT
  shipment_id,
  sku,
  quantity,
  coalesce(reno, 0) AS reno,
  coalesce(indy, 0) AS indy,
  coalesce(brooklyn, 0) AS brooklyn
FROM shipment_skus
JOIN review_queue USING (shipment_id)
LEFT JOIN shelf_stock USING (sku)
WHERE is_backorder = 0
