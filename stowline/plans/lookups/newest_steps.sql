SELECT inventory_work_queue_id AS task_id, id AS transaction_id, created_date
FROM inventory_transaction
WHERE task_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY task_id)
