-- uses: pending_shipments, coverage_corrected
SELECT DISTINCT
  pending_shipments.* EXCLUDE (expected_send_date, authorized_time, is_gb),
  strftime(authorized, '%I:%M:%S %p') AS authorized_time,
  if(reno_covered, 'Yes', 'No') AS all_reno_skus,
  if(indy_covered, 'Yes', 'No') AS all_indy_skus,
  if(is_gb = 1, 'Yes', 'No') AS is_gift
FROM pending_shipments
JOIN shipment USING (shipment_id)
LEFT JOIN coverage_corrected USING (shipment_id)
