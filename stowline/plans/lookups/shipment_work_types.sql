SELECT DISTINCT
  shipment_id,
  work_type_id,
  count(DISTINCT work_type_id) OVER (PARTITION BY shipment_id) AS work_types
FROM exporting_flags
WHERE shipment_id IS NOT NULL AND work_type_id IS NOT NULL
