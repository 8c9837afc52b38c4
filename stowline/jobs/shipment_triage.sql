-- uses: replacement_shipments, oversold_skus, stocked_demands, fewest_facilities
SELECT
  shipment_id,
  CASE
    WHEN shipment_id IN (SELECT shipment_id FROM replacement_shipments) THEN 'replacement'
    WHEN shipment_id IN (SELECT shipment_id FROM pending_demand JOIN oversold_skus USING (sku))
      THEN 'oversold'
    WHEN shipment_id IN (SELECT shipment_id FROM stocked_demands WHERE demand > on_hand)
      THEN 'waiting'
    WHEN shipment_id IN (
      SELECT shipment_id FROM fewest_facilities WHERE facility_count IS DISTINCT FROM 1
    ) THEN 'split'
    ELSE 'flagging_issue'
  END AS reason
FROM review_queue
WHERE is_backorder = 0
