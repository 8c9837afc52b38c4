SELECT
  shipment_id,
  CASE
    WHEN shipped_date IS NOT NULL THEN 'shipped'
    WHEN is_cancelled = 1 THEN 'cancelled'
    WHEN imported_date IS NOT NULL THEN 'in_warehouse'
    WHEN authorized IS NOT NULL THEN 'authorized'
    ELSE 'unpaid'
  END AS stage
FROM shipment
