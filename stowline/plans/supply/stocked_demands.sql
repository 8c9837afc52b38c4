-- uses: review_queue, shelf_stock
-- The demands of pending and back-ordered shipments, with each facility's stock.
SELECT
  shipment_id,
  sku,
  authorized,
  is_backorder,
  coalesce(brooklyn, 0) AS brooklyn,
  coalesce(indy, 0) AS indy,
  coalesce(reno, 0) AS reno,
  coalesce(on_hand, 0) AS on_hand,
  sum(quantity)::BIGINT AS demand,
  count(*) AS line_count
FROM review_queue
JOIN shipment_skus USING (shipment_id)
LEFT JOIN shelf_stock USING (sku)
WHERE sku IS NOT NULL
GROUP BY ALL
HAVING demand > 0
