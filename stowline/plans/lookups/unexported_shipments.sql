SELECT shipment_id, COLUMNS('^is_')
FROM shipment
WHERE coalesce(imported_date, shipped_date) IS NULL
