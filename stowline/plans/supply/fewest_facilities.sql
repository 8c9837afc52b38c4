-- uses: stocked_demands
WITH chosen AS (
  SELECT
    shipment_id,
    CASE
      WHEN min(brooklyn - demand) >= 0 THEN ['Brooklyn']
      WHEN min(indy - demand) >= 0 THEN ['Indy']
      WHEN min(reno - demand) >= 0 THEN ['Reno']
      WHEN min(brooklyn + indy - demand) >= 0 THEN ['Brooklyn', 'Indy']
      WHEN min(brooklyn + reno - demand) >= 0 THEN ['Brooklyn', 'Reno']
      WHEN min(indy + reno - demand) >= 0 THEN ['Indy', 'Reno']
      WHEN min(on_hand - demand) >= 0 THEN ['Brooklyn', 'Indy', 'Reno']
    END AS sites
  FROM stocked_demands
  WHERE is_backorder = 0
  GROUP BY shipment_id
)
SELECT shipment_id, length(sites)::INT AS facility_count, array_to_string(sites, '+') AS facilities
FROM chosen
