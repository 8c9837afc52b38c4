-- uses: pending_shipments, requeued_shipments, catalog_coverage, stock_coverage
SELECT
  listed.* EXCLUDE (expected_send_date, is_gb),
  if(catalog_coverage.covered, 'Yes', 'No') AS all_reno_skus,
  if(stock_coverage.covered, 'Yes', 'No') AS all_indy_skus,
  if(is_gb = 1, 'Yes', 'No') AS is_gift
FROM (FROM pending_shipments UNION ALL FROM requeued_shipments) AS listed
LEFT JOIN catalog_coverage USING (shipment_id)
LEFT JOIN stock_coverage USING (shipment_id)
