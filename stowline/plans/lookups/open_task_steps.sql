-- uses: open_tasks
SELECT task_id, container_key, sku, id AS transaction_id, created_date
FROM open_tasks
JOIN inventory_transaction ON inventory_work_queue_id = task_id
