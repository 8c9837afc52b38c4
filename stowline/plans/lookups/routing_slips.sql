SELECT
  shipment_id AS "SHIPMENT_ID",
  priority_code AS "PRIORITY_CODE_1",
  work_type AS "WORK_TYPE",
  if(is_gb = 1, 'Yes', 'No') AS "IS_GIFT?"
FROM exporting_flags
