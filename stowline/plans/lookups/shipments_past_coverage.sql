-- uses: review_queue
WITH judged_skus AS (
  SELECT sku, reno_enable, (
    SELECT count(*)
    FROM inventory_summary AS bin
    WHERE bin.sku = sku_master.sku AND location_type_id = 8 AND quantity > 1
  ) AS indy_bins
  FROM sku_master
  WHERE is_bits = 0 AND is_drop_ship = 0
)
SELECT shipment_id, authorized, (DATE '2024-09-10' - authorized::DATE)::INT AS days_past
FROM review_queue
JOIN order_shipment_sku USING (shipment_id)
JOIN judged_skus USING (sku)
WHERE is_backorder = 0 AND authorized < TIMESTAMP '2024-09-10 00:00:00'
GROUP BY shipment_id, authorized
HAVING count(DISTINCT sku) IN (sum(reno_enable), sum(indy_bins))
