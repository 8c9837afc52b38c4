SELECT
  shipment_id,
  strftime(authorized, '%I:%m:%S %p') AS original,
  strftime(authorized, '%I:%M:%S %p') AS corrected
FROM shipment
