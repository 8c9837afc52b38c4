-- uses: warehouse_stock
SELECT
  sku,
  coalesce(brooklyn, 0) AS brooklyn,
  coalesce(indy, 0) AS indy,
  coalesce(reno, 0) AS reno,
  coalesce(brooklyn, 0) + coalesce(indy, 0) + coalesce(reno, 0) AS on_hand
FROM sku_master
LEFT JOIN warehouse_stock USING (sku)
