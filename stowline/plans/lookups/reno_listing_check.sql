-- uses: warehouse_stock
SELECT sku, reno_enable, reno FROM sku_master LEFT JOIN warehouse_stock USING (sku)
