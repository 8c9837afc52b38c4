-- uses: pending_demand
SELECT
  shipment_id,
  needed.sku,
  id AS task_id,
  completed_date,
  epoch(authorized - completed_date) / 3600 AS idle_hours
FROM pending_demand AS needed
LEFT JOIN (FROM inventory_work_queue WHERE cancelled_date IS NULL) AS task
  ON task.sku = needed.sku AND completed_date <= authorized
QUALIFY
  row_number() OVER (PARTITION BY shipment_id, needed.sku ORDER BY completed_date DESC, id DESC) = 1
