-- uses: stocked_demands
WITH blocks AS (
  SELECT sku, demand, count(*) OVER (PARTITION BY shipment_id) AS blockers
  FROM stocked_demands
  WHERE is_backorder = 0 AND demand > on_hand
)
SELECT
  row_number() OVER (ORDER BY count(*) DESC, sku)::INT AS place,
  sku,
  count(*) AS blocked_shipments,
  count(*) FILTER (blockers = 1) AS sole_blocker,
  sum(demand)::BIGINT AS blocked_units
FROM blocks
GROUP BY sku
QUALIFY place <= 100
