-- uses: stocked_demands, facility_supply
SELECT
  shipment_id,
  sku,
  demand,
  needed.on_hand,
  demand - needed.on_hand AS shortfall,
  coalesce(sum(inbound), 0)::BIGINT AS inbound
FROM stocked_demands AS needed
LEFT JOIN facility_supply USING (sku)
WHERE is_backorder = 0 AND demand > needed.on_hand
GROUP BY ALL
