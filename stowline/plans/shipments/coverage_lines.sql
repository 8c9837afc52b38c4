-- The order lines on which coverage is judged.
SELECT shipment_id, sku, reno_enable
FROM order_shipment_sku
JOIN shipment USING (shipment_id)
JOIN sku_master USING (sku)
WHERE [is_cancelled, is_hold, is_bits, sku_master.is_drop_ship] = [0, 0, 0, 0]
  AND shipped_date IS NULL
  AND authorized >= TIMESTAMP '2024-09-10 00:00:00'
