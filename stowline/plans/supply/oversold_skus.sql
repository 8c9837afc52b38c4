-- uses: pending_demand
WITH totals AS (
  SELECT sku, sum(demand)::BIGINT AS demand, coalesce(inventory, 0)::BIGINT AS master_inventory
  FROM pending_demand
  LEFT JOIN sku_master USING (sku)
  GROUP BY sku, inventory
)
SELECT *, demand - master_inventory AS oversold_by FROM totals WHERE demand > master_inventory
