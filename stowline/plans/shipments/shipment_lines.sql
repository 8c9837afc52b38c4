SELECT
  shipment_id,
  sku,
  quantity AS sku_units_in_shipment,
  count(DISTINCT sku) OVER (PARTITION BY shipment_id) AS total_skus_in_shipment
FROM shipment_skus
WHERE shipment_id IS NOT NULL
