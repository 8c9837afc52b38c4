-- uses: facility_demands
WITH judged AS (
  SELECT *, bool_and(stock >= demand) OVER (PARTITION BY shipment_id, facility) AS covers_all
  FROM facility_demands
  WHERE is_backorder = 0
),
routed AS (
  SELECT
    shipment_id,
    sku,
    coalesce(
      min(facility) FILTER (covers_all),
      first(facility ORDER BY stock DESC, facility) FILTER (stock >= demand)
    ) AS facility
  FROM judged
  GROUP BY shipment_id, sku
)
SELECT *, count(DISTINCT facility) OVER (PARTITION BY shipment_id) > 1 AS needs_split FROM routed
