-- uses: dock_units, dock_stock_corrected
-- The five dock columns of each SKU in both editions.
WITH editions AS (
  SELECT 'original' AS edition, dock, sku, units FROM dock_units
  UNION ALL
  SELECT 'corrected', dock, sku, units FROM dock_stock_corrected
),
-- The docks whose units count towards Brooklyn.
brooklyn_docks AS (
  SELECT unnest([
    'Dock Returns', 'Dock 5', 'Dock 2', 'Dock 7', 'Dock 5 Overflow', 'Dock 7 Overflow',
    'Dock 2 Overflow', 'Dock 2 Prod', 'Dock 2 Pre-pack', 'Dock Bin Audit',
    'Dock Rebalance From Reno', 'Rebalance Indy', 'Backorder', 'IN TRANSIT'
  ])
)
SELECT
  edition,
  sku,
  sum(if(dock = 'Dock Transit To Reno', units, 0))::BIGINT AS dock_transit_to_reno,
  sum(if(dock = 'Reno Staging', units, 0))::BIGINT AS reno_staging,
  sum(if(dock = 'Indy Transit', units, 0))::BIGINT AS indy_transit,
  sum(if(dock = 'Indy Stage', units, 0))::BIGINT AS indy_stage,
  sum(if(dock IN (FROM brooklyn_docks), units, 0))::BIGINT AS bk_docks
FROM editions
GROUP BY edition, sku
