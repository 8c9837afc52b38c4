SELECT
  task.id AS task_id,
  step.id AS transaction_id,
  created_admin_id,
  completed_admin_id,
  created_date,
  step.quantity,
  note,
  (completed_admin_id IN (SELECT id FROM administrators)) IS TRUE AS completer_known
FROM inventory_work_queue AS task
JOIN inventory_transaction AS step ON step.inventory_work_queue_id = task.id
WHERE started_date IS NOT NULL
  AND coalesce(completed_date, cancelled_date) IS NULL
  AND task.quantity > 0
  AND task.sku < 900000000000
  AND created_admin_id IN (SELECT id FROM administrators)
QUALIFY step.id = max(step.id) OVER (PARTITION BY task.id)
