-- uses: review_queue
WITH promises AS (
  SELECT
    shipment_id,
    expected_delivery_date::DATE AS promised_day,
    coalesce(expected_days_in_transit, 0) AS transit_days
  FROM review_queue
  JOIN shipment_lookup USING (shipment_id)
  WHERE is_backorder = 0 AND expected_delivery_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY promised_day, transit_days DESC) = 1
)
SELECT
  *,
  date_diff('day', promised_day, DATE '2025-01-08') + transit_days AS days_late,
  promised_day < DATE '2025-01-08' AS already_overdue
FROM promises
WHERE days_late > 0
