-- uses: stocked_demands, facility_supply
WITH queue AS (
  SELECT
    *,
    on_hand + demand
      - sum(demand) OVER (PARTITION BY sku ORDER BY authorized NULLS LAST, shipment_id) AS left_over
  FROM stocked_demands
  LEFT JOIN (SELECT sku, sum(inbound) AS inbound FROM facility_supply GROUP BY sku) USING (sku)
)
SELECT
  shipment_id,
  sku,
  demand,
  greatest(least(left_over, demand), 0)::BIGINT AS from_shelf,
  greatest(least(left_over + greatest(inbound, 0), demand), 0)::BIGINT - from_shelf AS from_inbound,
  demand - from_shelf - from_inbound AS to_order
FROM queue
