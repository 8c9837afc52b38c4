SELECT
  task.id AS task_id,
  count(step.id) AS early_steps,
  first(step.id ORDER BY created_date, step.id) AS first_transaction_id,
  epoch(min(created_date) - started_date) AS wait_seconds
FROM inventory_work_queue AS task
LEFT JOIN inventory_transaction AS step
  ON inventory_work_queue_id = task.id
  AND created_date BETWEEN started_date AND started_date + INTERVAL 60 MINUTE
WHERE started_date IS NOT NULL
GROUP BY task.id, started_date
