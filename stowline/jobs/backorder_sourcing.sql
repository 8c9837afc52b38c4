-- uses: facility_demands
SELECT
  shipment_id,
  sku,
  facility,
  demand,
  (sum(demand) OVER oldest_first)::BIGINT AS running_demand,
  stock AS on_hand,
  stock >= running_demand AS can_supply
FROM facility_demands
WHERE is_backorder = 1
WINDOW oldest_first AS (PARTITION BY sku, facility ORDER BY authorized NULLS LAST, shipment_id)
