SELECT
  shipment_id,
  authorized,
  TIMESTAMP '2025-01-08 12:00:00' AS as_of,
  authorized::DATE = as_of::DATE AS later_today
FROM shipment
WHERE authorized > as_of
