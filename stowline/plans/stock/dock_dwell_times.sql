-- uses: dock_stock_corrected, open_tasks
WITH aged AS (
  SELECT dock, units, epoch(TIMESTAMP '2025-01-08 12:00:00' - min(started_date)) / 86400 AS days
  FROM dock_stock_corrected
  JOIN (inventory_summary JOIN open_tasks USING (container_key, sku)) ON id = inventory_summary_id
  WHERE open_tasks.quantity > 0
  GROUP BY inventory_summary_id, dock, units
)
SELECT
  dock,
  count(*) AS pallets,
  sum(units)::BIGINT AS units,
  sum(if(days > 7, units, 0))::BIGINT AS stale_units,
  avg(days) AS mean_days,
  max(days) AS longest_days
FROM aged
GROUP BY dock
