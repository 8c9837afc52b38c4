-- uses: review_queue
-- The age is rounded in whole numbers, because DuckDB would divide in floating point.
WITH aged AS (
  SELECT *, epoch_us(TIMESTAMP '2025-01-08 12:00:00') - epoch_us(authorized) AS micros
  FROM review_queue
  WHERE is_backorder = 0
)
SELECT DISTINCT
  shipment_id,
  priority_code,
  work_type,
  requested_ship_method,
  strftime(expected_delivery_date, '%m/%d/%y') AS expected_delivery_date,
  strftime(expected_send_date, '%m/%d/%y') AS expected_send_date,
  expected_days_in_transit,
  strftime(authorized, '%m/%d/%y') AS authorized_date,
  sign(micros) * ((abs(micros) + 432000000) // 864000000) / 100 AS age_in_days,
  strftime(authorized, '%I:%m:%S %p') AS authorized_time,
  is_gb
FROM aged
JOIN exporting_flags USING (shipment_id)
JOIN shipment_lookup USING (shipment_id)
WHERE work_type_id = 38
