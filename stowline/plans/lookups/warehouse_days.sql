SELECT shipment_id, epoch(shipped_date - imported_date) / 86400 AS days
FROM shipment
WHERE shipped_date >= imported_date
