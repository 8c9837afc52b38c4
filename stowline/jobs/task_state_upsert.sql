SELECT
  inventory_work_queue_id AS task_id,
  id AS transaction_id,
  completed_admin_id,
  created_date,
  count(*) OVER task AS n_steps,
  coalesce(sum(quantity) OVER task, 0)::BIGINT AS units
FROM inventory_transaction
WHERE inventory_work_queue_id IS NOT NULL AND created_admin_id IN (SELECT id FROM administrators)
WINDOW task AS (PARTITION BY inventory_work_queue_id)
QUALIFY id = max(id) OVER task
