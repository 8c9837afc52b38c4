-- uses: dock_stock_corrected, facility_supply, pending_demand
WITH shortages AS (
  SELECT sku, sum(units) AS shortage
  FROM (
    SELECT sku, demand AS units FROM pending_demand
    UNION ALL
    SELECT sku, -on_hand FROM facility_supply
  )
  GROUP BY sku
)
SELECT
  inventory_summary_id,
  sku,
  dock,
  units,
  row_number() OVER largest_first AS unload_order,
  least(units, shortage + units - sum(units) OVER largest_first)::BIGINT AS units_needed
FROM dock_stock_corrected
JOIN shortages USING (sku)
WINDOW largest_first AS (PARTITION BY sku ORDER BY units DESC, inventory_summary_id)
QUALIFY units_needed > 0
