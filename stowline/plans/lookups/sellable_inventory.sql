SELECT sku, inventory, coalesce(inventory, 0) AS sellable FROM sku_master
