SELECT
  shipment_id,
  day(imported_date - authorized)::INT AS days,
  hour(imported_date - authorized)::INT AS hours
FROM shipment
WHERE imported_date >= authorized
