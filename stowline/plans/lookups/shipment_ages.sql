WITH aged AS (
  SELECT shipment_id, epoch_us(TIMESTAMP '2025-01-08 12:00:00') - epoch_us(authorized) AS micros
  FROM shipment
  WHERE coalesce(imported_date, shipped_date) IS NULL
)
SELECT shipment_id, sign(micros) * ((abs(micros) + 432000000) // 864000000) / 100 AS age_in_days
FROM aged
