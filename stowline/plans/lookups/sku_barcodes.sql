SELECT sku::TEXT AS barcode, COLUMNS('^is_|reno_enable') <> 0 FROM sku_master
