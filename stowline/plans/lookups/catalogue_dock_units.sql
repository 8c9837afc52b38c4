-- uses: booked_dock_units
SELECT sku, dock_units, inventory FROM sku_master LEFT JOIN booked_dock_units USING (sku)
